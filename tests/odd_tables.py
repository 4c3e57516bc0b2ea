"""Small input tables full of edge cases. All data, including the malformed JSON, is synthetic."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.sources.dataset import INPUT_TABLES
from tests.support import day

SKEWED_FILM_ID = 7
FILM_IDS = [-3, 0, 2**62, *range(1, 46)]
TITLES = [
    "Dawn",
    "dawn ",
    " DAWN",
    "Café",
    "Café",
    "CAFÉ",
    "",
    "two\nlines",
    "\U0001f3ac",
    "～",
    None,
]
LOADED_DAYS = [
    -20,
    -19,
    -18,
    -15,
    -6,
    -5,
    -4,
    -1,
    0,
    1,
    2,
    3,
    7,
    8,
    9,
    17,
    18,
    32,
    33,
    34,
    47,
    55,
    60,
    61,
    62,
    68,
]
HOMEPAGES = [
    None,
    "",
    " ",
    "https://NETFLIX.example/amazon",
    "tv-apple",
    "tv\napple",
    "neighbors",
    "https://a.example",
]
RELEASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    "2024-01-05\n",
    " 2024-01-05",
    "1999-12-31",
    "2024-01-05",
    "1500-06-01",
]
INVALID_PAYLOADS = [
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "{'id': 1}",
    '{"id": 1',
    '{"id": 1} x',
    "{}{}",
    "[] ]",
    "<html>",
]


def _random_bronze_listings(rng: random.Random) -> list[tuple]:
    spans = {
        movie_id: sorted(rng.sample(range(len(LOADED_DAYS)), 2))
        for movie_id in FILM_IDS[:-3]
    }
    batches = []
    for index, day_number in enumerate(LOADED_DAYS):
        for _ in range(3):
            listed_ids = [
                movie_id
                for movie_id, (first, last) in spans.items()
                if first <= index <= last and rng.random() < 0.5
            ]
            rows = [
                (
                    movie_id,
                    rng.choice(TITLES) if rng.random() < 0.3 else f"Film {movie_id}",
                    rng.choice([None, math.nan, 0.0, *[rng.randrange(2, 20) / 2] * 6]),
                    rng.choice(
                        [None, 0, 40, 50, 99, 100, 1000, 12000, *[50 + 10 * index] * 6]
                    ),
                    rng.choice(
                        [
                            None,
                            math.nan,
                            0.0,
                            5.0,
                            5.0,
                            *[rng.randrange(1, 4000) / 8] * 4,
                        ]
                    ),
                    None if rng.random() < 0.03 else day(day_number),
                )
                for movie_id in [
                    *listed_ids,
                    *[SKEWED_FILM_ID] * (len(listed_ids) // 2),
                    None,
                ]
            ]
            arrival_delay = rng.choice([0, 0, 0, 0, 1.5, 4.5, 12.5])
            batches += [(index + arrival_delay, rows)] * rng.choice([1, 1, 1, 2])
    table = [
        (*row, 2**60 + 3 * batch_index, 2**40 * row_index - 1)
        for batch_index, (_, rows) in enumerate(
            sorted(batches, key=lambda batch: batch[0])
        )
        for row_index, row in enumerate(rows)
    ]
    table += rng.sample(table, 30)
    rng.shuffle(table)
    return table


def _random_details(rng: random.Random, movie_id: int | None) -> dict:
    def random_list(make_item) -> list:
        return [
            None if rng.random() < 0.1 else make_item()
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 3, 40]))
        ]

    def random_id(upper_bound: int) -> int | None:
        return None if rng.random() < 0.1 else int(upper_bound * rng.random() ** 2)

    return {
        "id": movie_id,
        "title": rng.choice(TITLES),
        "runtime": rng.choice([None, 0, 80, 95, 120, 150]),
        "budget": rng.choice([None, 0, -5, 10, 4_999_999, 5_000_000, 5_000_000, 2**40]),
        "genres": random_list(
            lambda: {"id": random_id(16), "name": rng.choice(TITLES)}
        ),
        "imdb_id": rng.choice(
            [None, "", "unknown", "x1", "X1", *[f"x{rng.randrange(30)}"] * 4]
        ),
        "homepage": rng.choice(HOMEPAGES),
        "origin_country": random_list(
            lambda: rng.choice(["NA", "na", "AA", "BB", "CC", "", "ZZ", "A'B"])
        ),
        "original_language": rng.choice([None, "", "na", "aa", "aa", "AA", "unknown"]),
        "production_companies": random_list(
            lambda: {
                "id": random_id(30),
                "name": rng.choice(TITLES),
                "origin_country": "NA",
            }
        ),
        "release_date": rng.choice(RELEASE_DATES),
    }


def _random_document(rng: random.Random, movie_id: int) -> str:
    if rng.random() < 0.15:
        return rng.choice([*INVALID_PAYLOADS, '[{"id": 1}]'])
    fields = _random_details(rng, rng.choice([movie_id] * 6 + [None, movie_id + 1])) | {
        "revenue": movie_id * 3,
        "tagline": "Soon",
    }
    for name in rng.sample(sorted(fields), 2):
        fields[name] = rng.choice(
            [None, "12", 1.5, 9, True, {"id": 1}, [5, "x", [1], {"id": "1", "name": 2}]]
        )
    del fields[rng.choice(sorted(fields))]
    return json.dumps(
        fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_records(rng: random.Random) -> list:
    records = [
        {
            "screening": {"id": 5},
            "id": rng.choice(
                [None, "8", 1.5, 2**63, SKEWED_FILM_ID, *[rng.randrange(40, 90)] * 12]
            ),
            "title": rng.choice([*TITLES, 5, ["x"]]),
            "vote_average": rng.choice(
                [None, "n/a", "7.5", True, 7, *[rng.randrange(100) / 10] * 9]
            ),
            "vote_count": rng.choice([None, 2.5, 120.0, "3", 10, 20]),
            "popularity": rng.choice([None, 3, 1e-7, 12.5]),
        }
        for _ in range(rng.randrange(5))
    ]
    return records + rng.choice(
        [[]] * 14 + [[None], [3, {"ID": 1}], [{"id": 88, "title": "Only two"}]]
    )


def _random_page(rng: random.Random) -> tuple:
    edge_cases = [
        (None, None),
        (429, "{}"),
        (500, None),
        (200, None),
        (200, "{}"),
        (200, rng.choice(INVALID_PAYLOADS)),
    ]
    edge_cases += [
        (200, json.dumps({"results": results})) for results in (None, "[]", {"id": 1})
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.15
        else (200, json.dumps({"results": _random_records(rng)}, indent=1))
    )


def build_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for each input table."""
    rng = random.Random(5)
    detail_ids = [*FILM_IDS[:5], *FILM_IDS[8:], None, None, 9, 9, 20, 21]
    pages = [
        (feed, day(day_number), page)
        for day_number in (100, 101, 102)
        for feed in range(8)
        for page in (1, 2, 2, 4)
    ]
    rng.shuffle(pages)
    listing_pages = [(seq, *page, *_random_page(rng)) for seq, page in enumerate(pages)]
    requested_ids = [
        rng.choice([SKEWED_FILM_ID, 60, *[rng.randrange(30, 90)] * 4])
        for _ in range(150)
    ]
    detail_responses = [
        (
            seq,
            movie_id,
            day(rng.randrange(96, 104)),
            rng.choice([200, 200, 200, 404, 429, None]),
            _random_document(rng, movie_id),
        )
        for seq, movie_id in enumerate(requested_ids)
    ] + [(-1, 89, day(100), 200, None)]
    listing_names = [
        f"now_playing_{day(day_number):%Y%m%d}.json" for day_number in (97, 98, 99)
    ]
    listing_files = [(feed, name) for feed in range(12) for name in listing_names] + [
        (0, f"now_playing_{day(100):%Y%m%d}.json"),
        *[
            (1, f"now_playing_{suffix}")
            for suffix in (
                "20240230.json",
                "20240409.JSON",
                "20240409.json\n",
                "2024049.json",
            )
        ],
    ]
    detail_names = {
        f"movie_{movie_id}.json": movie_id for movie_id in range(30, 58)
    } | {
        "movie_0058.json": 58,
        "movie_31_copy.json": 31,
        "movie_50_copy.json": 50,
        "a.b_59.x.json": 59,
        "movie_-3.json": -3,
        "movie_+61.json": 61,
        "movie_9223372036854775808.json": 62,
        "movie63.json": 63,
        "movie_64.JSON": 64,
        "movie_65 (1).json": 65,
        "movie_٦.json": 66,
    }
    return {
        "bronze_listings": _random_bronze_listings(rng),
        "bronze_movies": [
            (
                1000 - 7 * seq,
                *_random_details(rng, movie_id).values(),
                day(rng.choice([-10, -10, 1, 40])),
            )
            for seq, movie_id in enumerate(detail_ids)
        ],
        "movie_ledger": [(movie_id,) for movie_id in (*FILM_IDS[:40], 999)],
        "listing_pages": listing_pages + listing_pages[:6],
        "detail_responses": detail_responses + detail_responses[:12],
        "listing_files": [
            (
                seq,
                feed,
                name,
                (
                    rng.choice([*INVALID_PAYLOADS, "{}"])
                    if rng.random() < 0.2
                    else json.dumps(_random_records(rng))
                ),
            )
            for seq, (feed, name) in enumerate(listing_files)
        ],
        "detail_files": [
            (
                name,
                dt.datetime(2024, 4, rng.choice([1, 2])),
                _random_document(rng, movie_id),
            )
            for name, movie_id in detail_names.items()
        ],
        "country_codes": [
            *[("NA", "Námia")] * 2,
            ("AA", ' Upper, "Lower" '),
            ("AA", "Two\r\nlines \\"),
            ("BB", None),
            ("CC", "Łake \U0001f3ac"),
            (None, "Nowhere"),
            (None, None),
            ("#X", ""),
        ],
        "language_codes": [("na", "Naïve"), ("aa", "One, two"), ("", "Empty")],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
