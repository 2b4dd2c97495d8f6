from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkloom.plans import sizing
from linkloom.plans.lineage import CHECKPOINT_SETTING
from linkloom.plans.rows import create_small_df
from linkloom.session import build_session, temporary_settings
from tests.samples import write_messy_warehouse, write_warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("linkloom tests", settings)
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def warehouses(spark, warehouse, tmp_path_factory) -> dict[str, str]:
    return {
        "given": warehouse,
        "odd": write_messy_warehouse(tmp_path_factory.mktemp("odd")),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def edges_of(spark):
    """Return a factory that builds an edge DataFrame from pairs or a string like ``"1,2 2,3"``."""

    def create_edges_df(edges):
        if isinstance(edges, str):
            edges = [tuple(map(int, edge.split(","))) for edge in edges.split()]
        return create_small_df(spark, edges, "src long, dst long")

    return create_edges_df


@pytest.fixture
def ids_of(spark):
    return lambda *ids: create_small_df(
        spark, [(account_id,) for account_id in ids], "id long"
    )


@pytest.fixture
def text_folder(tmp_path):
    """Return a factory that writes each text to its own file in a new directory."""

    def write_text_files(name: str, *texts: str) -> str:
        folder = Path(tmp_path, name)
        folder.mkdir(parents=True)
        for index, text in enumerate(texts):
            (folder / f"file-{index}.txt").write_text(text)
        return str(folder)

    return write_text_files


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-input code paths on small inputs: many tasks and no broadcast joins."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 40)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def in_few_blocks(as_if_large, monkeypatch) -> None:
    """Like ``as_if_large``, but with fewer tasks so only the highest-degree accounts are hubs."""
    monkeypatch.setattr(sizing, "MAX_ROWS_PER_TASK", 200)
