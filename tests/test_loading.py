import csv
import gzip
import json
import re
from datetime import date
from random import Random

import pytest

from filmloom.functions.cells import NULL_MARKERS
from filmloom.plans.loading import CsvCatalog, load_csv_records, quarantine
from filmloom.sources.csv import parse_records, read_csv_cells
from filmloom.sources.outputs import read_table
from filmloom.sources.schema_file import read_schema_file
from filmloom.sources.tables import load_table
from tests.comparing import collect_rows, collect_values
from tests.settings import session_setting

RECORD_SCHEMA = "line_no bigint, file_name string, csv_text string"


def write_csv(path, rows, line_end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def write_json(path, document):
    path.write_text(json.dumps(document))
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_text_round_trips_through_csv(spark, tmp_path, line_end):
    texts = [
        'a,"b"',
        " padded ",
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "#x",
        "霧🎬",
        "x" * 50_000,
    ]
    texts += ['"', '""', " NA", "carriage\rreturn", "both\r\nkinds"]
    path = write_csv(
        tmp_path / "a.csv", [["a.b", "n"], *([text, 1] for text in texts)], line_end
    )
    assert collect_values(read_csv_cells(spark, path), "`a.b`") == texts


def test_every_null_marker_reads_as_null(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", [["cell", "n"], *([text, 1] for text in NULL_MARKERS)]
    )
    assert collect_values(read_csv_cells(spark, path), "cell") == [None] * len(
        NULL_MARKERS
    )


def test_records_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, numbers in (
        ("a", range(1, 40)),
        ("b", range(40, 3000)),
        ("c", range(3000, 3500)),
    ):
        write_csv(tmp_path / f"{name}.csv", [["n"], *([n] for n in numbers)])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1_500):
        cells = read_csv_cells(spark, str(tmp_path))
    assert collect_rows(cells) == [(n, str(n)) for n in range(1, 3500)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_reads_records_spanning_split_boundaries(spark, tmp_path, line_end):
    texts = [
        "plain",
        'a "b",\n"c"',
        "\n" * 90 + "long",
        "both\r\nkinds\r",
        '"',
        "status,a.b\nx",
    ]
    rows = [(str(n), texts[n % len(texts)]) for n in range(300)]
    rows += [("over many splits", "line\n" * 900), ("\n", "\n" + "x" * 3_000 + "\n")]
    path = write_csv(tmp_path / "a.csv", [["status", "a.b"], *rows, []], line_end)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1_000):
        cells = read_csv_cells(spark, path)
    assert sorted(cells.collect()) == [(n, *row) for n, row in enumerate(rows, 1)]
    assert cells.columns == ["line_no", "status", "a.b"]


def test_random_cells_round_trip_across_files_with_small_splits(spark, tmp_path):
    rng, rows = Random(0), []
    for name in "abcde":
        cells = (
            "".join(rng.choices('a,""\n\r', k=rng.randint(1, 30))) for _ in range(120)
        )
        file_rows = list(zip(cells, cells))
        write_csv(tmp_path / f"{name}.csv", [[], ["x", "y"], *file_rows])
        rows += file_rows
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 250):
        cells = read_csv_cells(spark, str(tmp_path))
    assert sorted(cells.collect()) == [(n, *row) for n, row in enumerate(rows, 1)]


def test_reads_very_long_multiline_record(spark, tmp_path):
    texts = ["first", "a line of a long synopsis\n" * 150_000, "last"]
    path = write_csv(tmp_path / "a.csv", [["text"], *([text] for text in texts)])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1_500_000):
        assert collect_values(read_csv_cells(spark, path), "text") == texts


def test_reads_gzip_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress('title\n"a\nb"\n'.encode("utf-8-sig"))
    )
    assert collect_values(read_csv_cells(spark, str(tmp_path)), "title") == ["a\nb"]


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    titles = ['The 12" Single', "Other", 'The 7" Single']
    (tmp_path / "a.csv").write_text("\n".join(["title,note", *titles]))
    assert collect_values(read_csv_cells(spark, str(tmp_path)), "title") == titles


# The malformed records are synthetic.
@pytest.mark.parametrize(
    "records, complaint",
    [
        ('1,"Open,Ann\n2,Two,Bo\n3,Three,Cy\n', "quote is never closed in .*a.csv"),
        ('1,"Open,Ann\n2,"Two",Bo\n3,Three,Cy\n', "Malformed CSV record 1"),
        ("1,One,Ann\n2,Hello, World,Bo\n", "Malformed CSV record 2: 2,Hello, World,Bo"),
    ],
)
def test_malformed_record_raises_error_with_location(
    spark, tmp_path, records, complaint
):
    (tmp_path / "a.csv").write_text(f"id,title,director\n{records}")
    with pytest.raises(Exception, match=complaint):
        read_csv_cells(spark, str(tmp_path)).count()


def test_columns_are_resolved_by_per_file_header(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["title", "director"], ["One", "Ann"]])
    write_csv(
        tmp_path / "b [2].csv", [["director", "rating", "title"], ["Bo", "7", "Two"]]
    )
    write_csv(tmp_path / "c.csv", [["title", "director"], ["Three", "Cy"]])
    write_csv(tmp_path / "d.csv", [])
    cells = read_csv_cells(spark, str(tmp_path))
    assert collect_rows(cells, "line_no", "title", "director", "rating") == [
        (1, "One", "Ann", None),
        (2, "Two", "Bo", "7"),
        (3, "Three", "Cy", None),
    ]


def test_reads_per_file_line_endings_without_python_workers(spark, tmp_path, capsys):
    line_ends = ["\r", "\n", "\r\n"]
    long_name = "n" * 20_000
    for index, end in enumerate(line_ends):
        text = f'{end}"a\rb\nc",{long_name}{end}"x{end}y",{index}{end}{end}z,"{end}"'
        (tmp_path / f"{index} %41.csv").write_bytes(text.encode())
    cells = read_csv_cells(spark, str(tmp_path))
    expected = [
        row
        for n, end in enumerate(line_ends)
        for row in ((f"x{end}y", str(n)), ("z", end))
    ]
    assert cells.columns == ["line_no", "a\rb\nc", long_name]
    assert sorted(cells.collect()) == [(n, *row) for n, row in enumerate(expected, 1)]
    cells.explain()
    assert not re.search("Python|Arrow|ExistingRDD", capsys.readouterr().out)


def test_reads_struct_type_and_json_schema_files(spark, tmp_path):
    fields = [
        {"name": name, "type": data_type, "nullable": True, "metadata": {}}
        for name, data_type in (("id", "long"), ("day", "date"), ("rating", "double"))
    ]
    properties = {
        "id": {"type": ["integer", "null"]},
        "day": {"type": "string", "format": "date"},
        "rating": {"type": "number"},
    }
    for document in ({"type": "struct", "fields": fields}, {"properties": properties}):
        schema = read_schema_file(spark, write_json(tmp_path / "schema.json", document))
        assert schema.simpleString() == "struct<id:bigint,day:date,rating:double>"


@pytest.mark.parametrize("document", [{}, {"properties": {"cast": {"type": "array"}}}])
def test_rejects_invalid_schema_file(spark, tmp_path, document):
    with pytest.raises(ValueError):
        read_schema_file(spark, write_json(tmp_path / "schema.json", document))


def test_applies_schema_by_column_name_and_counts_cast_failures(spark, tmp_path):
    rows = [
        ["adult", "day", "id", "note"],
        [" TRUE", "1999", "+7", "8"],
        ["no", "TBA", "NA", "x"],
    ]
    properties = {
        "id": {"type": "integer"},
        "day": {"type": "string", "format": "date"},
        "adult": {"type": "boolean"},
        "absent": {"type": "number"},
    }
    schema_path = write_json(tmp_path / "schema.json", {"properties": properties})
    typed_df = CsvCatalog(write_csv(tmp_path / "a.csv", rows), schema_path).read_typed(
        spark
    )
    assert collect_rows(typed_df) == [
        (1, True, date(1999, 1, 1), 7, "8", 0),
        (2, None, None, None, "x", 2),
    ]


def test_infers_types_and_generates_ids_without_schema(spark, tmp_path):
    rows = [
        [
            "title",
            "director",
            "genres",
            "country",
            "release_year",
            "durationMins",
            "adult",
            "cast",
        ],
        ["1917", "", "War", "UK", "2019-12-25", "119", "False", "7"],
        ["300", "Bo", "", "", "2006", "", "true", "Ann"],
    ]
    films = CsvCatalog(write_csv(tmp_path / "a.csv", rows)).read_films(spark)
    assert collect_rows(
        films, "id", "title", "release_year", "durationMins", "adult", "cast"
    ) == [
        (1, "1917", 2019, 119, False, "7"),
        (2, "300", 2006, None, True, "Ann"),
    ]


def test_raw_records_are_parsed_or_flagged_by_status(table):
    # The malformed records are synthetic.
    expected = {
        "": ("blank", None, None),
        "a,b": ("header", None, None),
        '"x,""y""\n", z\\': ("ok", 'x,"y"\n', " z\\"),
        'x"y': ("ok", 'x"y', None),
        '"NA",""': ("ok", None, None),
        '"' + 'x""' * 20_000 + '",': ("ok", 'x"' * 20_000, None),
        "x,y,": ("malformed", None, None),
        '"x"y,z': ("malformed", None, None),
        'x,"y': ("malformed", None, None),
    }
    records = table([(n, "f", text) for n, text in enumerate(expected)], RECORD_SCHEMA)
    parsed = collect_rows(
        parse_records(records, ["a", "b"]), "line_no", "status", "a", "b"
    )
    assert [row[1:] for row in parsed] == list(expected.values())


def test_load_writes_valid_and_malformed_records_to_separate_tables(table, output):
    columns = ["title", "director", "genres", "country"]
    texts = [",".join(columns), "One,Ann", '"cut', "", "Two"]
    records = table([(n, "f.csv", text) for n, text in enumerate(texts)], RECORD_SCHEMA)
    load_csv_records(records, columns, output)
    assert collect_rows(read_table(output / "films"), "id", "title") == [
        (1, "One"),
        (2, "Two"),
    ]
    assert collect_rows(read_table(output / "malformed")) == [(2, "f.csv", '"cut')]


def test_every_row_is_accepted_or_quarantined_with_all_columns(
    spark, awkward_dir, output
):
    films = load_table(spark, awkward_dir, "films")
    tables = quarantine(films, output)
    accepted = tables["accepted"]
    quarantined = tables["quarantined"]
    assert accepted.columns == films.columns
    assert quarantined.columns == [*films.columns, "reasons"]
    line_nos = collect_rows(accepted, "line_no") + collect_rows(quarantined, "line_no")
    assert sorted(line_nos) == collect_rows(films, "line_no")
