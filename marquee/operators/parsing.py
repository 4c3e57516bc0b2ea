"""Strict JSON parsing of a text column."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from marquee.functions.json_values import to_variant_schema
from marquee.operators.columns import with_column_evaluated_once


def _exceeds_parser_limits(text_col: str) -> Column:
    """Check whether text rejected by Spark may still be valid JSON: it has balanced brackets and exceeds a limit.

    The parser allows 20 million characters per string, 50,000 per key, 1,000 per number, and 1,000 nesting levels.
    """
    unescaped = F.regexp_replace(text_col, r"\\.", "_")
    without_strings = F.regexp_replace(unescaped, '"[^"]*"', "")
    brackets = F.translate(
        F.regexp_replace(without_strings, r"[^\[\]{}]+", ""), "{}", "[]"
    )
    is_balanced = F.length(brackets) == 2 * F.length(F.replace(brackets, F.lit("[")))
    # Each replacement removes the innermost nesting level; typical documents have only a few.
    outer_brackets = reduce(
        lambda acc, _: F.replace(acc, F.lit("[]")), range(10), brackets
    )
    is_too_long = (
        (F.octet_length(text_col) > 16_000_000)
        | unescaped.rlike(r'"[^"]{25000,}"\s*:')
        | without_strings.rlike("[0-9.eE+-]{1000}")
    )
    return is_balanced & (is_too_long | (F.length(outer_brackets) > 2 * 985))


def with_parsed_json(
    df: DataFrame, text_col: str, schema: DataType, report_limits: bool = False
) -> DataFrame:
    """Parse ``text_col`` once and add ``is_json`` and ``payload`` columns.

    ``is_json`` indicates whether the entire text is a single valid JSON value. ``payload`` has the type
    ``to_variant_schema(schema)`` and is null unless the text is valid and is the object or array that the schema
    describes. This enables duplicate JSON keys for the whole session; the last value of a duplicate key is used.

    Text that exceeds the parser's limits is never marked invalid. It fails the job unless ``report_limits`` is set,
    in which case ``is_json`` is null and the caller is responsible for reporting it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after the first value. Wrap the input as "[text, hash of text]":
    # if the second element is the sentinel hash, the text was exactly one value.
    sentinel = F.xxhash64(text_col)
    wrapped = F.concat(
        F.lit("["), text_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    error_message = F.concat(
        F.lit("JSON past the limits of the parser: "), F.left(text_col, F.lit(200))
    )
    # A successful parse always yields an array, so a boolean can safely flag text that exceeds the limits.
    limit_fallback = (
        F.lit(True).cast("variant") if report_limits else F.raise_error(error_message)
    )
    parsed = F.coalesce(
        F.try_parse_json(wrapped),
        F.when(_exceeds_parser_limits(text_col), limit_fallback),
    )
    is_json = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(sentinel)
    payload = F.when(
        is_json,
        F.try_variant_get("_sealed", "$[0]", to_variant_schema(schema).simpleString()),
    )
    nullable_is_json = F.when(
        F.try_variant_get("_sealed", "$", "boolean").isNull(), is_json
    )
    new_columns = nullable_is_json.alias("is_json"), payload.alias("payload")
    return with_column_evaluated_once(df, "_sealed", parsed).select(
        *df.columns, *new_columns
    )
