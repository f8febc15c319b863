import pytest
from pyspark.sql import functions as F

from filmloom.similarity import text_search
from filmloom.sources.tables import SCHEMAS


@pytest.mark.parametrize(
    "search", [text_search.synopsis_search, text_search.cosine_search]
)
def test_scored_pairs_per_partition_are_bounded(table, monkeypatch, search):
    schema = "line_no long, id long, title string, director string, genres string"
    films = table([(n, n, f"Fox {n:03}", "Ann", "Drama") for n in range(500)], schema)
    requests = table([(n, n, 0.0, 3) for n in range(20)], SCHEMAS["similar_requests"])
    original_cosines = text_search._cosines
    partition_sizes = []

    def spy_cosines(*args):
        scored_df = original_cosines(*args)
        partition_sizes.extend(
            size
            for _, size in scored_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return scored_df

    monkeypatch.setattr(text_search, "_cosines", spy_cosines)
    monkeypatch.setattr(text_search, "_ROWS_PER_TASK", 1_000, raising=False)
    search(requests, films.withColumn("description", F.lit("A long chase")), [])
    assert sum(partition_sizes) == 20 * 499
    assert max(partition_sizes) < 1_500
