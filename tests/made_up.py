"""Small test tables. All games, companies, pages and malformed strings are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfscore import schemas
from shelfscore.sources.catalog import TABLE_SCHEMAS

GENRES = (
    "arcade",
    "cozy",
    "kids' `corner`",
    "puzzle",
    "tactics",
    "unused",
    "v2.0 retro",
)
LEGACY_TEXT_COLUMNS = (
    *(
        "release_date",
        "year",
        "price",
        "is_free",
        "discount",
        "positive_ratings",
        "negative_ratings",
    ),
    *("total_ratings", "owners_min", "owners_max", "ccu"),
    *("genre_arcade", "genre_cozy", "genre_puzzle", "genre_tactics"),
)
TABLES = {
    **TABLE_SCHEMAS,
    "published_games": {
        "row_no": "bigint",
        **schemas.RELEASE_CORE,
        **{f"genre_{genre}": "int" for genre in GENRES},
    },
    "legacy_games": {
        "row_no": "bigint",
        "appid": "bigint",
        **dict.fromkeys(("name", *LEGACY_TEXT_COLUMNS), "string"),
    },
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}

BASE_TIMESTAMP = datetime(2026, 6, 1, 23, 59)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    ' "a", b\\',
    "two\r\nlines\n",
    "cr\ronly",
    "#1",
    '""',
    "Éclat 🎲",
    "x" * 256,
)
EDGE_CASE_COUNTS = (None, 0, -1, 3, 50, 100, 999_999_999_999)
EDGE_CASE_CENTS = (None, -1, 0, 1000, 1001, 3000, 3001, 20_001, 99_999, 100_000)
EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1.0, -0.25, 1.5)
EDGE_CASE_OWNERS = (
    *(None, "", "0 .. 20,000", "0 .. 20000", " 7 ..  2 ", "-7 .. 0"),
    *("5 .. ", "1 .. 2 .. 3", "1 ab 2", "1.5 .. 3"),
)
EDGE_CASE_DATES = (
    None,
    "",
    "2023-02-30",
    "2023-3-5",
    " 2023-03-05",
    "2023-03-05\n",
    "2021-12-31",
    "2026-12-31",
    "2027-01-01",
)
EDGE_CASE_LISTS = (
    *(
        None,
        "",
        "[]",
        "['cozy', 'cozy']",
        "['Cozy']",
        "['arcade', 'puz",
        "'arcade'",
        "[1]",
        "['a', None]",
        "['']",
    ),
    *(
        "[\"kids' corner\", 'a, b',]",
        r"""['rock \'n\' "roll"', 'back\\slash']""",
        "['v2.0 `x`','énigmes', '🎲', 'ｚ']",
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " 7 ",
        "347.0",
        "2e3",
        "12.5",
        "1,250",
        "$4.99",
        "nan",
        "inf",
        "<NA>",
        "True",
        "FALSE",
        "yes",
        "3d",
    ),
    *("+5", "-0", "0.6", ".5", "5.", "1.50e1", "1e19", "0x10"),
)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    """Write rows to a single Parquet file using the named table's schema; missing fields are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every table to the data folder; omitted tables are written empty."""
    for table_name in TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def listing(**overrides: object) -> dict:
    """Build a valid statistics service listing."""
    defaults = {
        "name": "Tin Otter",
        "developer": "Moth Works",
        "positive": 150,
        "negative": 50,
    }
    return {
        **defaults,
        "owners": "20,000 .. 50,000",
        "price": "499",
        "initialprice": "999",
        "discount": "50",
        **overrides,
    }


def make_page(page_id: int, body: object, **overrides: object) -> dict:
    """Build a raw page record for crawl 1, serializing the body to JSON unless it is a string or None."""
    defaults = {
        "page_id": page_id,
        "crawl_id": 1,
        "page_no": page_id,
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    return {**defaults, "body": _as_json(body), **overrides}


def make_store_data(**overrides: object) -> dict:
    """Build a valid store details payload for a game."""
    defaults = {
        "name": "Tin Otter",
        "developers": ["Moth Works Ltd"],
        "price_overview": {"final": 499},
    }
    return {
        **defaults,
        "genres": [{"description": "cozy"}],
        "release_date": {"date": "5 Mar, 2023"},
        **overrides,
    }


def response(
    response_id: int, key: object, data: dict | None, **overrides: object
) -> dict:
    """Build a successful store response record."""
    defaults = {
        "response_id": response_id,
        "app_key": str(key),
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    return {
        **defaults,
        "body": _as_json({str(key): {"success": True, "data": data}}),
        **overrides,
    }


def reading(reading_id: int, **overrides: object) -> dict:
    """Build a valid stats_readings record."""
    game = {
        "appid": 1,
        "name": "Tin Otter",
        "positive": 150,
        "negative": 50,
        "initialprice": 999,
        "discount": 0,
    }
    return {"reading_id": reading_id, "fetched_at": BASE_TIMESTAMP, **game, **overrides}


def make_raw_game(row_no: int, **overrides: object) -> dict:
    """Build a raw game record that passes the cleaning filters."""
    game = {
        "appid": row_no,
        "name": "Tin Otter",
        "developer_x": "Moth Works",
        "positive": 150,
        "negative": 50,
    }
    details = {
        "owners": "20,000 .. 50,000",
        "initialprice": 999,
        "release_date": "2023-03-05",
        "genres": "['cozy']",
    }
    return {"row_no": row_no, **game, **details, **overrides}


def make_published_game(
    row_no: int, genre_labels: Sequence[str] = ("puzzle",), **overrides: object
) -> dict:
    """Build a published game record that passes every validation check."""
    return {
        **{
            "row_no": row_no,
            "appid": row_no,
            "name": "Tin Otter",
            "release_date": date(2023, 3, 5),
            "year": 2023,
        },
        **{
            "developer": "Moth Works",
            "publisher": "Moth Works",
            "price": 9.99,
            "is_free": 0,
            "discount": 0,
        },
        **{
            "price_group": "<$10",
            "positive_ratings": 150,
            "negative_ratings": 50,
            "rating_ratio": 0.75,
        },
        **{
            "wilson_score": 0.7,
            "owners_min": 20_000,
            "owners_max": 50_000,
            "owners_midpoint": 35_000,
        },
        **{"owners_min_known": True, "ccu": 3, "genres": list(genre_labels)},
        **{f"genre_{genre}": int(genre in genre_labels) for genre in GENRES},
        **overrides,
    }


def uniform() -> dict[str, list[dict]]:
    """Build tables of valid, nearly identical rows that pass every check and have zero variance."""
    free_overrides = {"price": 0.0, "is_free": 1, "price_group": "Free"}
    return {
        "stats_pages": [make_page(0, {"1500000": listing()})] * 3,
        "store_responses": [response(1, 1_500_000, make_store_data())] * 3,
        "stats_readings": [reading(1)] * 3,
        "raw_games": [make_raw_game(i) for i in range(1, 31)],
        "published_games": [
            make_published_game(i, **(free_overrides if i % 2 else {}))
            for i in range(1, 62)
        ],
        "saved_filters": [{"filter_id": 1}, {"filter_id": 2, "price_min": 1.0}],
    }


def awkward(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables of shuffled, realistic rows with many fields replaced by boundary or malformed values."""
    rng = random.Random(seed)
    tables = {
        "stats_pages": _add_duplicates(rng, _generate_pages(rng)),
        "store_responses": _add_duplicates(rng, _generate_responses(rng)),
        "stats_readings": _add_duplicates(rng, _generate_readings(rng)),
        "raw_games": _generate_raw_games(rng),
        "published_games": _generate_published_games(rng),
        "legacy_games": _generate_legacy_games(rng),
        "export_files": _generate_export_files(rng),
        "saved_filters": _generate_saved_filters(),
        "column_docs": _generate_column_docs(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _as_json(body: object) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)


def _inject_edge_cases(
    rng: random.Random, row: dict, probability: float = 0.12, **edge_cases: Sequence
) -> dict:
    return {
        **row,
        **{
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < probability
        },
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 4)


def _random_timestamp(rng: random.Random) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=rng.choice((0, 0, 1, 2, 3000)))


def _random_company(rng: random.Random) -> str:
    return rng.choice(
        (
            "Moth Works",
            "moth works",
            "Moth Works ",
            "",
            "🎲" * 31,
            f"Studio {rng.randrange(60)}",
        )
    )


def _generate_pages(rng: random.Random) -> list[dict]:
    keys = [*map(str, range(1_499_995, 1_500_120)), "sub-1", "-5", "12 ", ""]
    valid_body = json.dumps({"1500001": listing()})
    bad_bodies = (
        None,
        "",
        "{}",
        " [ ] ",
        "[1]",
        "null",
        "7",
        "<html>",
        valid_body[:-1],
        valid_body + "x",
        valid_body + "}",
        f"[{valid_body}]",
    )

    def generate_listing() -> dict | None:
        base_listing = listing(
            positive=rng.randrange(40, 400), developer=_random_company(rng)
        )
        cents = (None, "", "n/a", "-1", "0", "100000", "9.5")
        edge_cases = {
            "name": EDGE_CASE_TEXTS,
            "developer": EDGE_CASE_TEXTS,
            "negative": EDGE_CASE_COUNTS,
            "price": cents,
            "initialprice": cents,
        }
        return rng.choices(
            [_inject_edge_cases(rng, base_listing, 0.2, **edge_cases), {}, None],
            [20, 1, 1],
        )[0]

    rows = [
        make_page(
            i,
            {key: generate_listing() for key in rng.sample(keys, 6)},
            crawl_id=i % 20,
            page_no=rng.randrange(8),
        )
        for i in range(100)
    ]
    rows += [
        make_page(100 + i, body, crawl_id=i, page_no=rng.randrange(8))
        for i, body in enumerate(bad_bodies)
    ]
    return [
        _inject_edge_cases(
            rng,
            {**row, "fetched_at": _random_timestamp(rng)},
            0.05,
            http_status=(None, 503),
        )
        for row in rows
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    valid_dates = ("MAR 05, 2024", " 5 mar, 2022 ", "2023-3-5", "1 Jan, 2027")
    invalid_dates = ("31 Apr, 2023", "Q3 2024", "5 March, 2023", "", None)
    genre_labels = ("Cozy", "cozy", "cozy", 'it\'s "a\\b"', "", "v2.0")
    rows = []
    for i in range(300):
        key = rng.choice([*range(1_499_995, 1_500_130), "sub-1"])
        data = _inject_edge_cases(
            rng,
            make_store_data(price_overview={"final": i}, blurb='a "blurb" {['),
            0.3,
            name=EDGE_CASE_TEXTS,
            is_free=(True, False, None),
            developers=(None, [], [""], ["Éclat", "Other"]),
            publishers=([], ["Heron\nPress"]),
            price_overview=(None, {}),
            genres=(None, [], [{"description": label} for label in genre_labels]),
            release_date=(
                None,
                *({"date": date_str} for date_str in valid_dates + invalid_dates),
            ),
        )
        row = response(
            i,
            key,
            rng.choices(
                [data, {}, None, {"type": "game"}, {"name": None}], [20, 1, 1, 1, 1]
            )[0],
        )
        body = row["body"]
        failure_body = body.replace("true", "false", 1)
        wrong_key_body = body.replace(str(key), "9", 1)
        bad_bodies = (
            None,
            "",
            "null",
            body[:-1],
            body + "]",
            failure_body,
            wrong_key_body,
        )
        rows.append(
            _inject_edge_cases(
                rng,
                {**row, "fetched_at": _random_timestamp(rng)},
                http_status=(None, 429),
                body=bad_bodies,
            )
        )
    return rows


def _generate_readings(rng: random.Random) -> list[dict]:
    edge_cases = {
        "positive": EDGE_CASE_COUNTS,
        "negative": EDGE_CASE_COUNTS,
        "initialprice": EDGE_CASE_CENTS,
        "discount": (None, -1, 100, 101),
    }
    appids = [7] * 25 + list(range(380, 430))
    rows = [
        reading(
            i, appid=rng.choice(appids), fetched_at=_random_timestamp(rng), positive=i
        )
        for i in range(300)
    ]
    return [
        _inject_edge_cases(rng, row, name=EDGE_CASE_TEXTS, **edge_cases) for row in rows
    ]


def _generate_raw_games(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1, 400):
        row = make_raw_game(
            3 * i,
            appid=rng.randrange(200),
            developer_x=f"Studio {i % 70}",
            developer_y=f"Studio {i % 70 + (i % 70 < 40)}",
            positive=rng.randrange(40, 4000),
            price=rng.randrange(6000) / 100,
            initialprice=rng.randrange(6000),
            average_forever=rng.choice((0, 0, 90, None)) if i % 5 < 3 else 0,
            median_forever=rng.choice((0, 45, None)),
            ccu=rng.choice((0, 12, None)),
            release_date=f"{2022 + i % 5}-03-05",
            genres=repr(rng.sample(GENRES, rng.randrange(3))),
        )
        text_cases = dict.fromkeys(
            ("name", "developer_x", "developer_y", "publisher_x", "publisher_y"),
            EDGE_CASE_TEXTS[:5],
        )
        numeric_cases = {
            "positive": EDGE_CASE_COUNTS,
            "negative": EDGE_CASE_COUNTS,
            "initialprice": EDGE_CASE_CENTS,
            "price": EDGE_CASE_DOUBLES,
        }
        parsing_cases = {
            "owners": EDGE_CASE_OWNERS,
            "release_date": EDGE_CASE_DATES,
            "genres": EDGE_CASE_LISTS,
        }
        rows.append(
            _inject_edge_cases(rng, row, **parsing_cases, **text_cases, **numeric_cases)
        )
    return rows + [
        make_raw_game(2000 + i, genres=text) for i, text in enumerate(EDGE_CASE_LISTS)
    ]


def _generate_published_games(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(1, 400):
        price, price_group = rng.choice(
            (
                (0.0, "Free"),
                (5.0, "<$10"),
                (rng.uniform(11, 30), "$10-30"),
                (60.0, ">$30"),
            )
        )
        row = make_published_game(
            2 * i,
            [genre for genre in GENRES if genre != "unused" and rng.random() < 0.3],
            appid=i,
            developer=_random_company(rng),
            price=price,
            is_free=int(price == 0),
            price_group=price_group,
            year=rng.choice((2022, 2023, 2023, 2025)),
            positive_ratings=rng.randrange(60, 9000),
            rating_ratio=rng.random(),
            wilson_score=round(rng.betavariate(8, 3), 2 if i % 2 else 12),
            owners_midpoint=rng.choice(
                (35_000, 35_000, 75_000, 75_001, 350_000, 1_500_000, 1_500_001)
            ),
        )
        integer_columns = (
            "appid",
            "positive_ratings",
            "negative_ratings",
            "owners_min",
            "owners_max",
            "owners_midpoint",
            "ccu",
        )
        edge_cases = {
            **dict.fromkeys(("name", "developer", "publisher"), EDGE_CASE_TEXTS),
            **dict.fromkeys(
                ("price", "rating_ratio", "wilson_score"), EDGE_CASE_DOUBLES
            ),
            **dict.fromkeys((*integer_columns, "discount"), EDGE_CASE_COUNTS),
            **dict.fromkeys(
                ("is_free", "genre_arcade", "genre_v2.0 retro"), (None, -1, 0, 1, 2)
            ),
            "release_date": (None, date(2021, 12, 31), date(2027, 1, 1)),
            "year": (None, 2021, 2026, 2027),
            "price_group": (None, None, "", "free"),
            "owners_min_known": (None, False, False),
            "genres": (
                None,
                [],
                [None],
                ["None", None, ""],
                ["cozy", "cozy"],
                ["Cozy", "a\\b\n'c'"],
            ),
        }
        rows.append(_inject_edge_cases(rng, row, 0.08, **edge_cases))
    return rows


def _generate_legacy_games(rng: random.Random) -> list[dict]:
    release_dates = (
        *EDGE_CASE_DATES,
        "2023-03-05 10:30:00",
        "2023-03-05 25:00:00",
        "2023-03-05T10:30:00",
        "45012",
    )
    return [
        {
            **{column: rng.choice(EDGE_CASE_NUMBERS) for column in LEGACY_TEXT_COLUMNS},
            "row_no": i,
            "appid": rng.choice((None, i, 7)),
            "name": rng.choice(EDGE_CASE_TEXTS),
            "release_date": rng.choice(release_dates),
        }
        for i in range(150)
    ]


def _generate_export_files(rng: random.Random) -> list[dict]:
    core_columns = list(schemas.RELEASE_CORE)
    headers = (
        core_columns,
        [*core_columns, "genre_B", "genre_a"],
        [*core_columns, "genre_b", "genre_a"],
        ["note", "name", "name"],
        core_columns[::-1],
    )
    edge_cases = {
        "name": EDGE_CASE_TEXTS,
        "developer": EDGE_CASE_TEXTS,
        "release_date": EDGE_CASE_DATES,
        "genres": EDGE_CASE_LISTS,
    }
    contents = [
        None,
        "",
        "\n",
        "name",
        "appid,name\r\n",
        '\nname\n\n""\n \nlast',
        "name,appid\n,\n,,\n",
    ]
    for i in range(20):
        header, buffer = headers[i % len(headers)], io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(("\n", "\r\n")),
            quoting=rng.choice((0, 0, 1)),
        )
        buffer.write(",".join(header) + writer.dialect.lineterminator)
        for _ in range(15):
            record = [
                rng.choice(edge_cases.get(column, EDGE_CASE_NUMBERS))
                for column in header
            ]
            writer.writerow(
                rng.choices([record, record[:-1], [*record, "x"], []], [10, 1, 1, 1])[0]
            )
        contents.append(buffer.getvalue())
    return [
        {"file_id": i, "file_name": f"games_{i}.csv", "content": text}
        for i, text in enumerate(contents * 2)
    ]


def _generate_saved_filters() -> list[dict]:
    filters = (
        {},
        {"years": [], "genres": [], "name_pattern": "", "developer": ""},
        {
            "years": [2023, 2023, 2025],
            "price_min": 5.0,
            "price_max": 30.0,
            "name_pattern": "^tin.*R$",
        },
        {"price_min": 10.0, "developer": "Moth Works"},
        {"price_max": 0.0, "developer": "All"},
        {"price_min": 40.0, "price_max": 20.0},
        {"genres": ["knitting", "Cozy", None], "name_pattern": "éCLAT"},
        {
            "genres": ["v2.0 retro", "kids' `corner`", "knitting"],
            "name_pattern": "(otter",
        },
        {"genres": ["unused"]},
        {"years": [2022], "chart_year": 2023},
        {"years": [None, 2021, 2027], "name_pattern": "*", "developer": "Moth Works"},
        {"chart_year": 2022, "name_pattern": "otter", "developer": "moth works"},
    )
    return [{"filter_id": 10**10 + i, **criteria} for i, criteria in enumerate(filters)]


def _generate_column_docs() -> list[dict]:
    documented_types = (
        *(
            ("genre_X (any)", "Int64"),
            ("genre_X again", "bool"),
            ("genre_cozy", "bool"),
            ("genre_arcade", None),
        ),
        *(
            ("price", "floating point"),
            ("price", "float"),
            ("name", "STRING"),
            ("developer", "text"),
            ("year", ""),
        ),
        *(
            ("genres", "list of dates"),
            ("price_group", "Categorical"),
            ("Appid", "bool"),
            ("gone", "int"),
        ),
    )
    return [
        {
            "entry_no": i,
            "column_name": column,
            "doc_type": doc_type,
            "description": f'Entry "{i}"',
        }
        for i, (column, doc_type) in enumerate(documented_types)
    ]
