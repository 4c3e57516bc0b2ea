"""Test edge cases of the column expressions and JSON parsing. The malformed JSON is synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marquee.functions import arrays, dates, file_names, numbers, text
from marquee.functions.json_values import missing_fields, json_type, cast_variant
from marquee.operators.parsing import with_parsed_json
from marquee.rules import PLATFORMS, RATING_BANDS
from marquee.schemas import DOUBLE, LONG, STRING, struct
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_cases(
        expression, input_type: str, cases: list[tuple], prepare=lambda df: df
    ):
        input_df = prepare(
            make_df(
                spark,
                [(index, case[0]) for index, case in enumerate(cases)],
                f"n int, v {input_type}",
            )
        )
        actual = [
            value
            for _, value in sorted(
                input_df.select("n", expression).collect(), key=lambda row: row.n
            )
        ]
        assert list(zip([case[0] for case in cases], actual)) == cases

    return assert_cases


def test_parse_iso_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024",
        "",
        " 2024-02-03",
        "2024-02-03\n",
        None,
    ]
    invalid += ["0000-01-01", "2024-02-03T00"]
    check(
        dates.parse_iso_date("v"),
        "string",
        [("2024-02-29", dt.date(2024, 2, 29)), *[(value, None) for value in invalid]],
    )


def test_listing_file_name_round_trips(check):
    check(
        file_names.listing_file_name("v"),
        "date",
        [(dt.date(2024, 4, 9), "now_playing_20240409.json")],
    )
    invalid = [
        "now_playing_20240431.json",
        "now_playing_20240409.json.tmp",
        "Now_playing_20240409.json",
        "2024-04-09",
    ]
    cases = [
        ("now_playing_20240409.json", dt.date(2024, 4, 9)),
        *[(name, None) for name in invalid],
    ]
    check(file_names.listing_file_date("v"), "string", cases)


def test_detail_file_id_parses_digits_after_first_underscore(check):
    valid = [
        "movie_12.json",
        "movie_0012_copy.json",
        "x.y_12",
        "movie_" + "0" * 30 + "12.json",
    ]
    invalid = [
        "movie12.json",
        "movie__12.json",
        "movie_-1.json",
        "movie_ 1.json",
        f"movie_{2**63}.json",
        "a_b_1.json",
    ]
    cases = [(name, 12) for name in valid] + [(name, None) for name in invalid]
    check(file_names.detail_file_id("v"), "string", cases)


def test_default_if_empty_preserves_whitespace(check):
    check(
        text.default_if_empty("v", "?"), "string", [(None, "?"), ("", "?"), (" ", " ")]
    )


def test_platform_patterns_match_substrings_ignoring_ascii_case(check):
    cases = [
        ("neigHBOrs", ["hbo"]),
        ("amazon tv\napple", ["tv.apple", "amazon"]),
        ("NETFLİX", []),
        (None, []),
    ]
    check(text.matching_patterns("v", PLATFORMS), "string", cases)
    check(
        text.contains_any("v", PLATFORMS),
        "string",
        [(value, bool(matches)) for value, matches in cases],
    )


def test_array_helpers(check):
    check(
        arrays.format_quoted_list("v"),
        "array<string>",
        [(["AB", None, "C'D"], "['AB' None 'C'D']"), ([], "[]")],
    )
    check(
        arrays.sorted_distinct("v"),
        "array<int>",
        [([3, None, 1, 3], [1, 3]), (None, []), ([None], [])],
    )
    genres = [{"id": 2}, None, {"id": None}, {"id": 2}]
    check(
        arrays.pluck("v", "id"),
        "array<struct<id:int>>",
        [(genres, [2, None, 2]), (None, [])],
    )


def test_boundary_value_gets_lowest_matching_band(check):
    cases = [
        (-math.inf, "Mala"),
        (4.0, "Mala"),
        (4.01, "Buena"),
        (7.0, "Buena"),
        (7.5, "Excelente"),
    ]
    check(numbers.band_label("v", [4.0, 4.0, 7.0], RATING_BANDS), "double", cases)


def test_is_json_requires_exactly_one_valid_value(check):
    valid = ["{}", " [1] \n", "null", "3", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        "",
        " ",
        None,
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        '{"a": 01}',
        '"\t"',
    ]
    cases = [(value, True) for value in valid] + [(value, False) for value in invalid]
    check(
        "is_json", "string", cases, lambda df: with_parsed_json(df, "v", struct(a=LONG))
    )


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            LONG,
            [
                ("7", 7),
                ('"7"', None),
                ("7.5", None),
                ("true", None),
                (str(2**63), None),
            ],
        ),
        (
            LONG,
            [
                ("120.0", 120),
                ("-1e2", -100),
                ('"7.0"', None),
                ("1e-2", None),
                ("1e400", None),
            ],
        ),
        (
            DOUBLE,
            [
                ("7", 7.0),
                ("0.1", 0.1),
                ("1e-3", 0.001),
                ('"7"', None),
                ('"NaN"', None),
                ("true", None),
            ],
        ),
        (
            STRING,
            [('"\\u00e9"', "é"), ('""', ""), ("7", None), ("[]", None), ("null", None)],
        ),
        (
            ArrayType(struct(id=LONG)),
            [('[{"id": 1}, 2, null, {}]', [(1,), None, None, (None,)]), ('"[]"', None)],
        ),
        (LONG, [('1, "a": 2', 2)]),
    ],
)
def test_cast_variant_does_not_coerce_between_json_types(check, kind, cases):
    def parse_as_field(df):
        return with_parsed_json(
            df.withColumn("v", F.format_string('{"a": %s}', "v")), "v", struct(a=kind)
        )

    check(cast_variant("payload.a", kind), "string", cases, parse_as_field)


def test_null_field_is_not_reported_missing(check):
    schema = struct(a=LONG, b=LONG)
    cases = [
        ('{"a": null, "b": "x"}', []),
        ('{"A": 1, "b": 1, "c": {"a": 1}}', ["a"]),
        ("5", ["a", "b"]),
    ]
    check(
        missing_fields("payload", schema),
        "string",
        cases,
        lambda df: with_parsed_json(df, "v", schema),
    )


def test_json_types(check):
    cases = [
        ("null", "null"),
        ("true", "boolean"),
        ("1", "number"),
        ("1.5", "number"),
        ("1e9", "number"),
    ]
    check(
        json_type("parse_json(v)"),
        "string",
        [*cases, ('"1"', "string"), ("[{}]", "array"), ("{}", "object")],
    )
