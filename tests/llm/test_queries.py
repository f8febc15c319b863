import pytest

from filmloom.llm import queries
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents, random_text

ROW_PRESERVING_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.host_quality_rules,
    queries.repeated_passages,
    queries.near_copy_components,
    queries.pseudonymised_documents,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize(
    "query",
    [*ROW_PRESERVING_QUERIES, queries.temperature_mix, queries.fuzzy_line_dedup],
)
def test_query_handles_edge_case_and_empty_tables(spark, table, tmp_path, query):
    labels = [(905, 1, 0), (905, 0, 1), (906, 0, 1), (900, None, None), (None, 1, 1)]
    tables = {
        "documents": make_documents(spark, EDGE_CASE_DOCUMENTS),
        "labels": table(labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(
            [(1, random_text("twice", 12)), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/awkward/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    edge_case_df, empty_df = (
        query(spark, f"{tmp_path}/{name}") for name in ("awkward", "empty")
    )
    row_count = len(edge_case_df.collect())
    assert (
        row_count == len(EDGE_CASE_DOCUMENTS)
        if query in ROW_PRESERVING_QUERIES
        else row_count
    )
    assert edge_case_df.dtypes == empty_df.dtypes and not empty_df.collect()


def test_default_secret_logs_warning(spark, sample_dir, caplog):
    queries.pseudonymised_documents(spark, sample_dir)
    assert queries.SECRET_SETTING in caplog.text
