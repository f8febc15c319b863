import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmloom.__main__ import main
from filmloom.plans import digests, jobs, reports
from filmloom.plans.jobs import BUILT, SKIPPED, CatalogJobs
from filmloom.plans.loading import CsvCatalog, ParquetCatalog
from filmloom.sources.outputs import read_table
from tests.comparing import get_file_mtimes, collect_rows, collect_values

# Five well-known films, with full dates in the release_year column.
CATALOG_CSV = """\
id,title,release_year,genres,director,country,rating
1,The Matrix,1999-03-31,"Action, Sci-Fi",Lana Wachowski,USA,8.7
2,Inception,2010-07-16,"Action, Sci-Fi, Thriller",Christopher Nolan,USA,8.8
3,Interstellar,2014-11-07,"Adventure, Drama, Sci-Fi",Christopher Nolan,USA,8.6
4,The Dark Knight,2008-07-18,"Action, Crime, Drama",Christopher Nolan,USA,9.0
5,Memento,2000-09-05,"Mystery, Thriller",Christopher Nolan,USA,8.4
"""


@pytest.fixture
def source(tmp_path):
    (tmp_path / "films.csv").write_text(CATALOG_CSV)
    (tmp_path / "schema.json").write_text(
        json.dumps({"properties": {"id": {"type": "integer"}}})
    )
    return CsvCatalog(str(tmp_path / "films.csv"), str(tmp_path / "schema.json"))


@pytest.fixture
def run(source, output):
    path_args = [
        "--csv",
        source.path,
        "--schema",
        source.schema_path,
        "--output",
        output.path,
    ]
    return lambda command, *extra_args: main([command, *path_args, *extra_args])


def test_all_command_writes_every_output_and_is_idempotent(run, output):
    assert run("all") == 0
    sizes_df = digests.output_sizes(output, jobs.FEATURED_DIRECTOR)
    assert dict(collect_rows(sizes_df, "output_name", "amount")) == {
        "films": 5,
        "main_dataset": 5,
        "genres": 13,
        "similarity_index": 0,
        "quality_report": 0,
        "genre_analysis": 5,
        "genre_analysis_Action": 3,
        "genre_analysis_Drama": 2,
        "director_analysis": 5,
        "director_analysis_Christopher Nolan": 4,
        "year_analysis_2000_2010": 3,
        "year_analysis_1990_2000": 2,
        "custom_query_results": 3,
        "similar_films_1": 0,
        "similar_films_2": 0,
        "recommendations": 5,
        "similarity_patterns": 5,
    }
    recommendations_df = digests.similarity_report_entries(output).filter(
        "report = 'recommendations'"
    )
    assert collect_values(recommendations_df, "id", order="entry_no") == [2, 3, 4, 5, 1]
    main_df = read_table(output / "main_dataset")
    assert collect_values(main_df, "decade") == [1990, 2010, 2010, 2000, 2000]

    mtimes_before = get_file_mtimes(output.path)
    assert run("all") == 0
    assert get_file_mtimes(output.path) == mtimes_before


def test_interrupted_load_resumes_only_incomplete_outputs(source, output):
    CatalogJobs(source, output).load()
    mtimes_before = get_file_mtimes(output.path)
    uncommitted_path = f"{(output / 'genres').next_version()}/genre=Action"
    read_table(output / "main_dataset").write.parquet(uncommitted_path)

    statuses = CatalogJobs(source, output).etl()
    assert statuses == dict(zip(digests.ETL_OUTPUTS, [SKIPPED] * 2 + [BUILT] * 3))
    assert digests.etl_rows(output, "genres").count() == 13
    assert mtimes_before.items() <= get_file_mtimes(output.path).items()


def test_rebuild_reloads_changed_source_once(source, output):
    CatalogJobs(source, output).load()
    Path(source.path).write_text(CATALOG_CSV + "6,More,2020,War,,,\n")
    rebuild_jobs = CatalogJobs(source, output, rebuild=True)
    assert set(rebuild_jobs.load().values()) == {BUILT}
    assert set(rebuild_jobs.load().values()) == {SKIPPED}
    assert read_table(output / "main_dataset").count() == 6


def test_job_failure_runs_remaining_jobs_and_exits_nonzero(run, monkeypatch):
    executed_jobs = []
    monkeypatch.setattr(CatalogJobs, "etl", lambda self: 1 / 0)
    for job in jobs.JOBS[1:]:
        monkeypatch.setattr(
            CatalogJobs, job, lambda self, job=job: executed_jobs.append(job)
        )
    assert run("all") == 1
    assert executed_jobs == ["queries", "similarity"]


@pytest.mark.parametrize("option", ["--csv", "--schema", "--stop-words"])
def test_missing_input_fails_before_writing_output(run, output, option, caplog):
    assert run("all", option, f"{output.path}-missing") == 1
    assert "not found" in caplog.text
    assert not get_file_mtimes(output.path)


def test_director_pattern_is_sanitized_to_prevent_path_traversal():
    assert "director_analysis_.._Nolan._" in jobs.standard_reports("../Nolan.*")


def test_rejects_unknown_command(run, source, output):
    with pytest.raises(SystemExit):
        run("everything")
    with pytest.raises(ValueError, match="Unknown command"):
        CatalogJobs(source, output).run("load")


def test_plain_parquet_source_is_processed_in_id_order(table, tmp_path, output):
    rows = [
        (None, "A", "War"),
        (7, "B", "Noir"),
        (2, "Z", "Western"),
        (2, "C", "Sport"),
    ]
    films_df = table(rows, "id long, title string, genres string")
    films_df = films_df.withColumns({"director": F.lit("Ann"), "country": F.lit("UK")})
    expected_genres = ["Sport", "Western", "Noir", "War"]
    assert (
        collect_values(
            reports.genre_report(films_df)["top_genres"], "genre", "top_rank"
        )
        == expected_genres
    )
    films_df.repartition(3).write.parquet(f"{tmp_path}/plain")
    CatalogJobs(ParquetCatalog(f"{tmp_path}/plain"), output).load()
    assert (
        collect_values(read_table(output / "main_dataset"), "genres") == expected_genres
    )
    assert main(["queries", "--parquet", f"{tmp_path}/absent"]) == 1
