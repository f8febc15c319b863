"""Check each deterministic built-in query against its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from filmloom.queries import (
    analysis,
    analysis_sql,
    catalog,
    catalog_sql,
    recommending,
    recommending_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

SQL_MODULES = {
    catalog: catalog_sql,
    analysis: analysis_sql,
    similarity: similarity_sql,
    recommending: recommending_sql,
    streams: streams_sql,
}
QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each leaves most cores idle."""

    def compare(name, data_dir):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(compare, name, request.getfixturevalue(data))
        for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name",
    ["batch_recommendations", "similar_films_for_all", "description_similar_films"],
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, awkward_dir, no_broadcasts, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
