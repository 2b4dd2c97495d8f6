"""Test the built-in reports against their reference SQL on provided, edge-case and empty tables."""

import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from linkloom.queries import clustering, paths, triangles
from linkloom.queries.catalog import REPORTS
from tests import brute_force
from tests.comparing import assert_matches_sql, get_physical_plan, rows
from tests.samples import read_warehouse_edges

SQL_STATEMENTS = {
    **{
        name: statement
        for name, report in REPORTS.items()
        if (
            statement := getattr(
                sys.modules[report.__module__], f"{name.upper()}_SQL", None
            )
        )
    },
    "two_hop_paths_shuffle": paths.TWO_HOP_PATHS_SQL,
    "two_hop_paths_broadcast": paths.TWO_HOP_PATHS_SQL,
    "triangle_count_shuffle": triangles.TRIANGLE_COUNT_SQL,
    "triangle_count_broadcast": triangles.TRIANGLE_COUNT_SQL,
}


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    ), plan


@pytest.fixture(scope="module")
def checked_writes():
    """Validate the physical plan of every intermediate snapshot and table a report writes."""

    def with_plan_check(write):
        def check_and_write(writer, *args):
            assert_scalable_plan(writer._df)
            write(writer, *args)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="module")
def started(request, spark, warehouses, checked_writes):
    """Run the selected tests' reports concurrently, since a single report leaves most cores idle."""
    selected = [
        item for item in request.session.items if "started" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(REPORTS[case[0]], spark, warehouses[case[1]])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_reference_sql(started, warehouses, name, tables):
    result_df = started[name, tables].result()
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, SQL_STATEMENTS[name], warehouses[tables])


def test_kmeans_reports_match_brute_force(spark, warehouse):
    counts = list(Counter(dst for _, dst in read_warehouse_edges(warehouse)).values())
    upper_bounds = {
        clustering.kmeans_history: max(counts),
        clustering.kmeans_repair: 564512,
    }
    for report, bound in upper_bounds.items():
        expected = brute_force.kmeans(
            counts, [bound * eighths / 8 for eighths in (1, 3, 5, 7)], 4
        )
        np.testing.assert_allclose(rows(report(spark, warehouse)), expected, rtol=1e-12)
