"""Small input tables with many edge cases, ties and near duplicates.

All names and texts here, including the corrupted ones, are synthetic test data.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.queries.inputs import (
    DELIVERY_COLUMNS,
    FEATURED_DIRECTOR,
    HOUSE_PSEUDONYM,
    SECOND_DIRECTOR,
)
from filmloom.sources.tables import SCHEMAS

STOP_WORDS = ["the", "of", "it", "and", "don't"]
_WORDS = "Copper Lantern Winter Orchard Zebra curse 1917 the of Amélie ΟΔΟΣ 霧灯港 𝒜𝒜 ｚｚ x".split()
_FILLER_WORDS = [f"w{number}" for number in range(150)]
_TITLES = [
    None,
    "",
    " ",
    "It",
    "it",
    " It",
    "The",
    "…",
    "\tCopper Lantern\xa0",
    "Zebra Zebra",
]
_DIRECTORS = [
    *[HOUSE_PSEUDONYM] * 6,
    FEATURED_DIRECTOR,
    FEATURED_DIRECTOR,
    SECOND_DIRECTOR,
    None,
    "",
    "Zed",
    "Łuc Ö",
    "Unknown Director",
    HOUSE_PSEUDONYM.upper(),
    f"Zed, {FEATURED_DIRECTOR}",
]
_GENRES = [
    "Action",
    "Drama",
    "Comedy",
    "Thriller",
    "drama",
    "Action & Adventure",
    "Action and Adventure",
    *["Music", "Musical", "Western", "Horror", "War"] * 3,
    "Faith/Spiritual",
    "Mélodrame",
    "007",
    "a=b%2F*[c]{d}",
    "(Live",
    "",
    "\tWar\xa0",
    "Long " * 70,
    "__HIVE_DEFAULT_PARTITION__",
]
_YEARS = [None, 0, -1, 199, 1899, 1900, 1979, 2030, 2031, 2**31 - 1, *range(1988, 2013)]
_RATINGS = [
    None,
    math.nan,
    -1.0,
    -0.0,
    0.0,
    100.0,
    math.inf,
    8.0,
    8.5,
    7.25,
    7.2501,
    7.2502,
    3.0,
]
_NUMBER_CELLS = [
    "1",
    "2",
    "7",
    " 12 ",
    "+3",
    "-4",
    "007",
    "2147483648",
    "9223372036854775808",
    "8.5",
    ".5",
    "9.",
    "1e1",
    "1e999",
    "8d",
    "7,5",
    "92 min",
    "\t5",
    "٣",
    "0x1F",
    "Infinity",
    "NA",
    " NA",
    "",
    None,
]
_DATE_CELLS = [
    "1999",
    " 2004 ",
    "0000",
    "199",
    "1999-03-31",
    " 2010-07-16 ",
    "2003-02-30",
    "0000-01-01",
    "0001-01-01",
    "2005-01-02T10:00",
    "2006-01-02 x",
    "2007-01-02x",
    "2008-1-2",
    "14/06/1999",
    "c. 1987",
    "19999",
    "TBA",
    "N/A",
    None,
]
_OPERANDS = [
    None,
    "",
    "0",
    "2000",
    "2010",
    "7.25",
    "1999.5",
    "-1e400",
    "9" * 30,
    " 8 ",
    "true",
    "FALSE",
    "high",
    "Drama",
    "Unknown",
    "^Cop",
    "n$",
    "(",
    "a|b",
    "Zed",
    "C",
]


def _random_text(random: Random, max_words: int) -> str:
    return " ".join(random.choices(_WORDS, k=random.randint(1, max_words)))


def _random_title(random: Random) -> str | None:
    draw = random.random()
    if draw < 0.05:
        filler = random.sample(_FILLER_WORDS, random.randint(24, 90))
        return " ".join([*[_random_text(random, 2)] * random.choice([1, 30]), *filler])
    if draw < 0.08:
        return " ".join(_FILLER_WORDS[: random.randint(24, 70)])
    return random.choice(_TITLES) if draw < 0.3 else _random_text(random, 4)


def _random_film(random: Random) -> dict:
    genres = random.choice([",", ", "]).join(
        random.choices(_GENRES, k=random.randint(1, 3))
    )
    return {
        "title": _random_title(random),
        "director": random.choice(_DIRECTORS),
        "cast_names": random.choice([None, "Ann", "Ann, Bo"]),
        "country": random.choice([None, "Unknown", "Valdorne", "Ombrisk, Valdorne"]),
        "release_year": random.choice(_YEARS),
        "adult": random.choice([None, True, False]),
        "duration_mins": random.choice([None, -1, 0, 99, 100, 2**31 - 1]),
        "genres": random.choice([None, ",", *[genres] * 18]),
        "description": random.choice(
            [None, "", 'a "b",\\\nc\\', *[_random_text(random, 12)] * 5]
        ),
        "rating": random.choice(_RATINGS),
    }


def _random_id(random: Random) -> int | None:
    return random.choice(
        [None, 3, 3, -(2**62), 2**62, *random.choices(range(1, 260), k=20)]
    )


def _films(random: Random) -> list[dict]:
    films = [{**_random_film(random), "id": _random_id(random)} for _ in range(330)]
    valid_fields = {
        "title": "Copper Lantern",
        "genres": "Music, War",
        "release_year": 2000,
    }
    films += [
        {**_random_film(random), **valid_fields, "id": film_id} for film_id in (1, 2)
    ]
    films += [dict(film) for film in random.choices(films, k=20)]
    films += [{**films[-21], "id": _random_id(random)} for _ in range(40)]
    line_numbers = random.sample(range(-50, 10**12), len(films))
    return [{**film, "line_no": line_no} for film, line_no in zip(films, line_numbers)]


def _random_cells(random: Random) -> dict:
    return {
        **_random_film(random),
        **{
            name: random.choice(_NUMBER_CELLS)
            for name in ("id", "duration_mins", "rating")
        },
        **{
            name: random.choice(_DATE_CELLS)
            for name in ("release_year", "release_date")
        },
        "adult": random.choice(["TRUE", " false ", "no", "1", "nan", None]),
        "cast_names": random.choice(
            ["#N/A", '"', '""', " Ann ", "A\r\nB", "A\rB", "#x", "\\N"]
        ),
    }


def _random_csv_record(random: Random) -> str:
    buffer = io.StringIO()
    cells = _random_cells(random)
    csv.writer(buffer).writerow(cells[name] for name in DELIVERY_COLUMNS)
    well_formed = buffer.getvalue().removesuffix("\r\n")
    truncated = well_formed[: random.randrange(len(well_formed))]
    malformed = [
        "",
        ",",
        '""',
        '"a"b',
        'a"b,"c"',
        ' "a,b"',
        ",".join(DELIVERY_COLUMNS),
        well_formed + ",",
    ]
    return random.choice(
        [well_formed, well_formed, truncated, random.choice(malformed)]
    )


def _random_feed(random: Random) -> list[dict]:
    changes = []
    for change_id in random.sample(range(1_000), 200):
        changed_at = datetime(2024, 1, 1) + timedelta(hours=random.randrange(0, 200, 8))
        delay = timedelta(hours=random.choice([0, 24, 25, 700]))
        changes.append(
            {
                **_random_film(random),
                "id": _random_id(random),
                "change_id": change_id,
                "changed_at": changed_at,
                "published_at": changed_at + delay,
                "withdrawn": random.random() < 0.25,
            }
        )
    return changes + random.choices(changes, k=30)


def _random_user(random: Random, user_id: int) -> dict:
    def sample_or_none(values: list) -> list | None:
        return random.choice(
            [None, *[random.choices(values, k=random.randint(0, 4))] * 3]
        )

    years = dict(
        zip(("first_year", "last_year"), random.choices([*_YEARS, -(2**31)], k=2))
    )
    return {
        "user_id": user_id,
        "preferred_genres": sample_or_none([*_GENRES, None, "r", ", ", "c,W"]),
        "preferred_directors": sample_or_none(_DIRECTORS),
        "preferred_years": random.choice([None, years, years]),
        "num_recommendations": random.choice([None, -1, 0, 1, 3, 31, 32, 64, 70, 500]),
    }


def _random_saved_query(random: Random, query_id: int) -> dict:
    columns = [
        *_random_film(random),
        "id",
        "line_no",
        "decade",
        "clean_title",
        "change_id",
        "Title",
        None,
    ]
    operators = (
        "equals in between greater_than less_than contains not_contains like".split()
    )
    conditions = [
        {
            "column_name": random.choice(columns),
            "op": random.choice([*operators, None]),
            "operands": random.choice(
                [None, [], *[random.choices(_OPERANDS, k=3)] * 8]
            ),
        }
        for _ in range(random.choice([0, 1, 1, 1, 1, 2]))
    ]
    return {
        "query_id": query_id,
        "conditions": random.choice([None, [None], *[conditions] * 20]),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet, empty if not in ``tables``, and return the directory."""
    for name, schema_ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of all input tables, keyed by table name."""
    random = Random(seed)
    return {
        "films": _films(random),
        "film_exports": [
            {**_random_cells(random), "line_no": 3 * line} for line in range(150)
        ],
        "delivery_lines": [
            {
                "line_no": line,
                "file_name": f"{line % 2}.csv",
                "csv_text": _random_csv_record(random),
            }
            for line in random.sample(range(1_000), 150)
        ],
        "film_feed": _random_feed(random),
        "film_pairs": [
            {
                "pair_id": pair_id,
                "id_a": _random_id(random),
                "id_b": _random_id(random),
                "judged_similar": random.choice(
                    [None, True, False, False, False, False]
                ),
            }
            for pair_id in range(1_500)
        ],
        "user_preferences": [_random_user(random, user_id) for user_id in range(150)],
        "similar_requests": [
            {
                "request_id": request_id,
                "film_id": _random_id(random),
                "similarity_threshold": random.choice(
                    [None, math.nan, -1.0, 0.0, 0.05, 0.1, 0.3, 0.4, 0.6, 0.7, 1.0, 2.0]
                ),
                "top_n": random.choice([None, -1, 0, 3, 300]),
            }
            for request_id in range(80)
        ],
        "saved_queries": [
            _random_saved_query(random, query_id) for query_id in range(120)
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
