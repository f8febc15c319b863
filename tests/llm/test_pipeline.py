import re

import pyarrow as pa
import pytest

import corpus_pipeline
from filmloom.llm import queries, queries_sql
from filmloom.llm.corpus import load, small_arrow_batches
from filmloom.sources.scratch import materialize
from tests.comparing import assert_same_rows, connect, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_text,
)


@pytest.fixture
def corpus_dir(table, tmp_path):
    items = table([(1, random_text("exam", 30))], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, corpus_dir):
    clean_texts = [random_text(n, 200) for n in range(30)]
    footer = random_text("footer", 120)
    injected_rows = [
        (100, "too short"),
        (101, clean_texts[0]),
        (102, f"{random_text(102, 60)}\n{footer}"),
        (103, f"{random_text(103, 60)}\n{apply_random_edits(footer, 0, 1)}"),
        # This duplicate has different line breaks, so line deduplication misses it.
        (104, re.sub(r"((?:\S+ ){9}\S+) ", r"\1\n", clean_texts[1])),
        (105, f"{random_text(105, 60)} {random_text('exam', 10)}"),
        (106, f"{random_text(106, 60)} {random_text('exam', 9)}"),
    ]
    docs = original_docs = make_documents(
        spark, [*enumerate(clean_texts), *injected_rows, *EDGE_CASE_DOCUMENTS]
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == original_docs.dtypes
        removed_ids[name] = [
            row[0]
            for row in collect_rows(stage_input[["doc_id"]].exceptAll(docs[["doc_id"]]))
        ]
    assert removed_ids == {
        "quality_rules": [None, 100, 900, 901, 902, 904],
        "line_dedup": [101, 905],
        "near_duplicates": [104],
        "decontamination": [105],
    }
    trimmed_rows = collect_rows(docs.filter("doc_id = 103"), "text", "n_chars")
    assert trimmed_rows == [(random_text(103, 60), len(random_text(103, 60)))]


def test_pipeline_tolerates_lost_shuffle_outputs(spark, corpus_dir, lost_shuffles):
    # All ids are multiples of three, so they share one source, which the mix samples in full.
    clean_rows = [(3 * n, random_text(n, 200)) for n in range(30)]
    injected_rows = [
        (300, "too short"),
        (303, apply_random_edits(clean_rows[0][1], 0, 1)),
        (306, re.sub(r"((?:\S+ ){9}\S+) ", r"\1\n", clean_rows[1][1])),
        (309, f"{random_text(309, 60)} {random_text('exam', 10)}"),
    ]
    make_documents(spark, clean_rows + injected_rows).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert (
        collect_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "text")
        == clean_rows
    )
    assert lost_shuffles


def test_deduplicates_rows_with_same_id_and_text(spark, corpus_dir):
    deduplicated_df = corpus_pipeline.near_duplicates(
        spark, make_documents(spark, EDGE_CASE_DOCUMENTS), corpus_dir
    )
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"), list(set(EDGE_CASE_DOCUMENTS))
    )


def test_small_arrow_batches_limits_batch_bytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    with small_arrow_batches(spark):
        assert max(collect_rows(texts.mapInArrow(get_batch_sizes, "size long"))) < (
            3 << 20,
        )


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir):
    make_documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.host_quality_rules, queries_sql.RULE_COUNTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS),
        (queries.near_copy_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["rules", "benchmark", "near copies"],
)
def test_query_columns_match_reference_sql_on_sample_data(
    spark, sample_dir, query, sql
):
    with connect(sample_dir) as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, load(spark, sample_dir, name).toArrow())
        expected = connection.sql(sql)
        assert_same_rows(
            collect_rows(query(spark, sample_dir), *expected.columns),
            expected.fetchall(),
        )
