"""Check that each catalog query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.helpers import assert_same_table
from wattshed.plans import catalog
from wattshed.plans.statements import has_sql

QUERIES = {name: query for name, query in catalog.QUERIES.items() if has_sql(name)}
DATA_DIR_FIXTURES = ["odd_dir", pytest.param("sample_dir", marks=pytest.mark.slow)]


@pytest.fixture(scope="module", params=DATA_DIR_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.originalname == "test_query_matches_its_sql"
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
        for name, query in QUERIES.items()
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "change", [{"k": [1, 3]}, {"v": [0.5001, None]}, {"v": [0.5, 0.0]}]
)
def test_assert_same_table_detects_mismatch(change):
    columns = {"k": [1, 2], "v": [0.5, None]}
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(columns), pa.table(columns | change))
