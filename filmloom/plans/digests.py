"""Flatten the stored batch job outputs into tables for monitoring and dashboards."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.plans import jobs
from filmloom.scaling.ranking import rank_dense_integers
from filmloom.sources.genre_folders import GenreFolders
from filmloom.sources.outputs import Output, read_table
from filmloom.sources.reports import read_sections
from filmloom.sources.tables import literal_table

ETL_OUTPUTS = ("films", "main_dataset", "genres", "similarity_index", "quality_report")
_PATTERNS_REPORT = "similarity_patterns"
_FILM_LIST_REPORTS = (
    *(f"similar_films_{search['film_id']}" for search in jobs.SIMILARITY_SEARCHES),
    "recommendations",
)

# Summary fields that downstream tools depend on. Nested fields use dot notation.
PUBLISHED_FIELDS = {
    "quality_report": (
        "total_checks passed_checks failed_checks total_rows total_columns duplicate_rows"
    ).split(),
    "year_range_analysis": "year_range.start year_range.end total_films".split(),
    "similarity_patterns": (
        "total_films unique_genres unique_directors year_range.min year_range.max"
    ).split(),
    "find_similar_films": (
        "similarity_threshold top_n total_similar_films target_film.id target_film.title "
        "target_film.director target_film.genres target_film.release_year"
    ).split(),
}


def _union_all(dfs: Iterable[DataFrame], *column_names: str) -> DataFrame:
    return reduce(DataFrame.union, dfs).toDF(*column_names)


def _read_total_films(output: Output, report_name: str) -> DataFrame:
    schema = "total_films bigint, total_films_found bigint"
    summary = read_sections(output / report_name, schema, "summary")
    return summary.select(F.coalesce("total_films", "total_films_found"))


def _read_ranked_films(output: Output, report_name: str) -> DataFrame:
    schema = (
        "match_rank int, pick_rank int, id bigint, title string, "
        "similarity_score double, score double"
    )
    return read_sections(
        output / report_name, schema, "similar_films", "recommendations"
    ).select(
        F.lit(report_name).alias("report"),
        "section",
        F.coalesce("match_rank", "pick_rank").alias("entry_no"),
        "id",
        F.col("title").alias("label"),
        F.coalesce("similarity_score", "score").alias("amount"),
    )


def etl_rows(output: Output, name: str) -> DataFrame:
    """Read the rows of one ETL output. For the quality report, return its validation results."""
    if name == "genres":
        return GenreFolders(output / name).read()
    if name == "quality_report":
        return read_sections(output / name, "status string", "validation_results")
    return read_table(output / name)


def etl_counts(output: Output) -> DataFrame:
    """Return ETL counts: table rows, films per genre partition, index pairs and check totals."""
    item_labels = {"films": "rows", "main_dataset": "rows", "similarity_index": "pairs"}
    counts = [
        etl_rows(output, name).agg(F.lit(name), F.lit(label), F.count("*"))
        for name, label in item_labels.items()
    ]
    by_genre = etl_rows(output, "genres").groupBy("genre").count()
    metrics = ["passed_checks", "failed_checks", "duplicate_rows"]
    schema = ", ".join(f"{name} bigint" for name in metrics)
    summary = read_sections(output / "quality_report", schema, "summary")
    quality = summary.unpivot([], metrics, "item", "amount")
    counts += [
        by_genre.select(F.lit("genres"), "*"),
        quality.select(F.lit("quality_report"), "*"),
    ]
    return _union_all(counts, "output_name", "item", "amount")


def standard_report_entries(output: Output, director: str) -> DataFrame:
    """Return each standard report's film count (at rank 0) and its top ten entries."""
    schema = "top_rank int, genre string, occurrences bigint, director string, film_count bigint"
    columns = [
        "top_rank",
        F.coalesce("genre", "director"),
        F.coalesce("occurrences", "film_count"),
    ]
    dfs = []
    for report in jobs.standard_reports(director):
        top = read_sections(
            output / report, schema, "top_genres", "top_directors_by_film_count"
        )
        total = _read_total_films(output, report).select(
            F.lit(0), F.lit("total_films"), "*"
        )
        dfs.append(top.select(columns).union(total).select(F.lit(report), "*"))
    return _union_all(dfs, "report", "top_rank", "label", "amount")


def pattern_entries(report: Output) -> DataFrame:
    """Return numbered entries from a stored patterns report's ranked sections and yearly trend."""
    ranked = read_sections(
        report,
        "top_rank int, genre string, label string, director string, decade string, "
        "occurrences bigint, pair_count bigint, film_count bigint",
        "most_common_genres",
        "genre_cooccurrences",
        "top_directors_by_film_count",
        "most_productive_decades",
    ).select(
        "section",
        "top_rank",
        F.coalesce("genre", "label", "director", "decade"),
        F.coalesce("occurrences", "pair_count", "film_count"),
    )
    years = read_sections(
        report, "release_year int, film_count bigint", "yearly_film_trend"
    )
    trend = rank_dense_integers(years, ["section"], "release_year", "number").select(
        "section",
        F.col("number").cast("int"),
        F.col("release_year").cast("string"),
        "film_count",
    )
    return _union_all([ranked, trend], "section", "entry_no", "label", "amount")


def similarity_report_entries(output: Output) -> DataFrame:
    """Return the matches, recommendations and patterns from the four stored similarity reports."""
    films = reduce(
        DataFrame.union,
        (_read_ranked_films(output, report) for report in _FILM_LIST_REPORTS),
    )
    patterns = pattern_entries(output / _PATTERNS_REPORT).withColumn(
        "report", F.lit(_PATTERNS_REPORT)
    )
    return films.unionByName(patterns, allowMissingColumns=True)


def report_entries(output: Output, director: str) -> DataFrame:
    """Return the entries of all twelve stored reports.

    Standard report entries are assigned to a ``summary`` or ``top_ten`` section.
    """
    standard = standard_report_entries(output, director).withColumnRenamed(
        "top_rank", "entry_no"
    )
    section = F.when(F.col("entry_no") == 0, "summary").otherwise("top_ten")
    standard = standard.withColumn("section", section)
    return similarity_report_entries(output).unionByName(
        standard, allowMissingColumns=True
    )


def output_sizes(output: Output, director: str) -> DataFrame:
    """Return one count per output of the three jobs: rows, films or failed checks."""
    counts = {}
    for name in ETL_OUTPUTS:
        predicate = (
            F.col("status") == "FAIL" if name == "quality_report" else F.lit(True)
        )
        counts["etl", name] = etl_rows(output, name).agg(F.count_if(predicate))
    for report in jobs.standard_reports(director):
        counts["queries", report] = _read_total_films(output, report)
    for report in _FILM_LIST_REPORTS:
        counts["similarity", report] = _read_ranked_films(output, report).agg(
            F.count("*")
        )
    counts["similarity", _PATTERNS_REPORT] = _read_total_films(output, _PATTERNS_REPORT)
    labeled_dfs = (df.select(*map(F.lit, labels), "*") for labels, df in counts.items())
    return _union_all(labeled_dfs, "job", "output_name", "amount")


def release_contents(output: Output) -> DataFrame:
    """Return film counts and rating sums for a release's main dataset and genre partitions.

    Paths are resolved from the release manifest.
    """
    spark, manifest = output.spark, output.manifest()
    aggregates = F.count("*"), F.zeroifnull(F.sum("rating"))
    films = spark.read.schema("rating double").parquet(
        manifest["tables"]["main_dataset"]
    )
    schema = "rating double, full_genre string, genre string"
    paths_by_version = {}
    for path in manifest["genres"].values():
        paths_by_version.setdefault(path.rsplit("/", 1)[0], []).append(path)
    version_dfs = (
        spark.read.schema(schema).option("basePath", version_path).parquet(*paths)
        for version_path, paths in paths_by_version.items()
    )
    genre_films = reduce(
        DataFrame.unionByName, version_dfs, literal_table(spark, [], schema)
    )
    dfs = [
        films.agg(F.lit("main_dataset"), F.lit("all"), *aggregates),
        genre_films.groupBy(F.lit("genres"), F.coalesce("full_genre", "genre")).agg(
            *aggregates
        ),
    ]
    return _union_all(dfs, "output_name", "item", "film_count", "rating_sum")


def _read_json_objects(report: Output, section: str) -> DataFrame:
    """Read a stored section as schemaless JSON into a variant column named ``object``."""
    lines = report.spark.read.text(report.manifest()["sections"][section])
    return lines.select(F.parse_json("value").alias("object"))


def _extract_json_fields(
    json_df: DataFrame, entry: Column, fields: Sequence[str]
) -> DataFrame:
    """Extract fields, nested up to one level, as strings or numbers based on their JSON type."""
    map_type = "map<string, variant>"
    field = F.concat_ws(".", "name", "inner_name")
    value = F.coalesce("inner", "outer")
    is_string = F.schema_of_variant(value) == "STRING"
    return (
        json_df.select(
            "object", F.explode(F.col("object").cast(map_type)).alias("name", "outer")
        )
        .select(
            "*",
            F.explode_outer(F.col("outer").try_cast(map_type)).alias(
                "inner_name", "inner"
            ),
        )
        .filter(field.isin(*fields))
        .select(
            entry,
            field,
            F.when(is_string, value.cast("string")),
            F.when(~is_string, value.try_cast("double")),
        )
    )


def published_fields(reports: Mapping[str, Output]) -> DataFrame:
    """Return the :data:`PUBLISHED_FIELDS` and quality checks of stored reports as one table.

    A similarity search whose target film was not found produces no rows.
    """
    dfs = []
    for name, report in reports.items():
        summary = _read_json_objects(report, "summary")
        if name == "find_similar_films":
            summary = summary.filter(
                F.variant_get("object", "$.target_film.id", "long").isNotNull()
            )
        field_dfs = [
            _extract_json_fields(summary, F.lit("summary"), PUBLISHED_FIELDS[name])
        ]
        if name == "quality_report":
            checks = _read_json_objects(report, "validation_results")
            check_name = F.variant_get("object", "$.check", "string")
            field_dfs.append(
                _extract_json_fields(checks, check_name, ["check", "status", "message"])
            )
        dfs += [df.select(F.lit(name), "*") for df in field_dfs]
    return _union_all(dfs, "report", "entry", "field", "text_value", "number_value")
