"""Check that every query handles empty input tables, as found in a new deployment."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_raw_tables
from wattshed.plans.catalog import QUERIES

# These queries list tables, constraints or reports, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "build_warehouse": 6,
    "check_foreign_keys": 7,
    "dimension_members": 2,
    "export_results": 17,
    "fact_row_counts": 3,
}


@pytest.mark.slow
def test_every_query_runs_on_empty_tables(spark, tmp_path):
    input_dir = write_raw_tables(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        row_counts = list(
            pool.map(
                lambda query: query(spark, input_dir).toArrow().num_rows,
                QUERIES.values(),
            )
        )
    assert {
        name: count for name, count in zip(QUERIES, row_counts) if count
    } == FIXED_ROW_COUNTS
