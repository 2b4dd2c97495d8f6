"""Small synthetic datasets for tests."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources.warehouse import SCHEMAS

# Two triangles, one mutual pair, an account that follows nobody (6) and one without followers (7).
TINY_EDGES = [(1, 2), (2, 3), (3, 1), (2, 1), (3, 4), (4, 5), (5, 3), (5, 6), (7, 1)]
TINY_EDGES_TEXT = "".join(f"{src},{dst}\n" for src, dst in TINY_EDGES)

# Forty accounts in a ring, each following the next twenty.
WIDE_RING_EDGES = [(n, (n + step) % 40) for n in range(40) for step in range(1, 21)]

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def generate_messy_graph(
    seed: int, size: int = 24, edges: int = 80
) -> list[tuple[int, int]]:
    """Generate random edges with duplicates, self-loops, mutual pairs, extreme IDs and hub ID 1."""
    rng = random.Random(seed)
    ids = [SMALLEST_ID, LARGEST_ID, *range(-1, size - 3)]
    graph = [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)]
    graph += [(1, neighbor) for neighbor in rng.sample(ids, size // 2)]
    graph += [(neighbor, 1) for neighbor in rng.sample(ids, size // 2)]
    graph += [(dst, src) for src, dst in rng.sample(graph, edges // 5)]
    return graph + rng.sample(graph, edges // 5) + [(1, 1), (1, 1), (size, size)]


def generate_sparse_graph(seed: int) -> list[tuple[int, int]]:
    """Generate 3-cycles, some joined by one-way edges and some isolated, plus an isolated self-loop."""
    rng = random.Random(seed)
    ids = rng.sample([SMALLEST_ID, LARGEST_ID, *range(-5, 29)], 36)
    cycles = [ids[start : start + 3] for start in range(0, 24, 3)]
    graph = [(cycle[i - 1], cycle[i]) for cycle in cycles for i in range(3)]
    graph += [(rng.choice(ids[6:]), rng.choice(ids[6:])) for _ in range(18)]
    return graph + graph[:3] + [(99, 99)]


def make_event(
    event_id: int, src, dst, event_type, minute, logged_day: int = 0
) -> tuple:
    """Build a ``follow_events`` row with an event time ``minute`` minutes after ``START_TIME``."""
    event_time = None if minute is None else at(minute)
    return (
        event_id,
        src,
        dst,
        event_type,
        event_time,
        START_TIME + timedelta(days=logged_day, hours=23),
    )


def at(minute: float) -> datetime:
    return START_TIME + timedelta(minutes=minute)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to one Parquet file using the schema of the warehouse table ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
    return str(path)


def write_warehouse(warehouse_dir: Path, **tables: list[tuple]) -> str:
    """Write all warehouse tables, leaving any unspecified tables empty."""
    for table_name in SCHEMAS:
        write_table(
            warehouse_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(warehouse_dir)


def write_messy_warehouse(warehouse_dir: Path) -> str:
    """Write a small warehouse with nulls, duplicates, malformed lines and edge-case IDs, times and names."""
    rng = random.Random(0)
    graph = generate_messy_graph(7)
    ids = [*sorted({vertex for edge in graph for vertex in edge}), 500, None]
    malformed_lines = [
        "",
        " \t",
        "1",
        "1,",
        "x,1",
        "1, 2",
        f"{LARGEST_ID + 1},1",
        "+01,-0,9",
        "1:2:3",
        "1:x",
    ]
    edge_lines = [
        f"{src},{dst}" for src, dst in generate_messy_graph(8, edges=30)
    ] + malformed_lines
    adjacency_lines = [
        f"{a}:{rng.choice(ids[:-1])},,{rng.choice(ids[:-1])}" for a in ids[:-1] * 2
    ]
    count_lines = [
        f"{n},{int(rng.paretovariate(0.6)) - 3}" for n in range(200)
    ] + malformed_lines
    centroid_lines = [
        ("current", line)
        for line in ("2,1", "2.0,3", " 4 , 1e1", "-5,0", "NaN,1", "9e9,0")
    ]
    centroid_lines += [
        ("Current", "7,1"),
        ("", "0,0"),
        ("a/b %20*é", "3.5,1"),
        ("unreadable", "c,e"),
    ]
    minutes = [-30_000_000.5, 0, 10, 20.001, 360, 1440, 1450, 5_000_000, None]
    event_types = ["follow"] * 4 + ["unfollow"] * 2 + ["FOLLOW", None]
    field_choices = (ids[::3], ids[::3], event_types, minutes, (-25_000, 0))
    events = [make_event(n - 99, *map(rng.choice, field_choices)) for n in range(400)]
    events += [
        make_event(400 + n, *edge, "unfollow", 5) for n, edge in enumerate(graph[::4])
    ] + events[:30]
    return write_warehouse(
        warehouse_dir,
        follow_edges=[*graph, (None, 1), (1, None), (None, None), (600, None)],
        follow_events=[*events, make_event(LARGEST_ID, None, 1, "follow", 0)],
        accounts=[(account,) for account in ids[3:-1]]
        + [(n,) for n in range(700, 705)],
        search_sources=[(LARGEST_ID,), (SMALLEST_ID,), (0,), (0,), (24,), (500,)],
        account_pairs=[(n, rng.choice(ids), rng.choice(ids)) for n in range(-5, 200)],
        edge_lines=[
            (n, ("a", "A", "")[n // 30], line) for n, line in enumerate(edge_lines)
        ],
        adjacency_lines=list(enumerate([*adjacency_lines, "900:", *malformed_lines])),
        count_lines=list(enumerate(count_lines)),
        centroid_lines=[(n, *line) for n, line in enumerate(centroid_lines)],
    )


def read_warehouse_edges(warehouse: str) -> list[tuple[int, int]]:
    table = pq.read_table(f"{warehouse}/follow_edges.parquet").drop_null()
    return list(zip(table["follower"].to_pylist(), table["followee"].to_pylist()))
