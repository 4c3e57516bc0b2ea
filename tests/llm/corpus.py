"""Helpers for building small synthetic corpora and checking results on the supplied tables against DuckDB."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marquee.plain_sql import sql_for
from tests.support import assert_rows, make_df

# Input column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "digest",
    "words",
    "shingles",
    "node",
    "row",
    "seed",
    "count",
    "score",
    "spans",
    "toxic",
    "bucket",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no shingles."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def edited(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, very long and non-ASCII text, duplicate rows, and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "?! --"),
        (None, generate_text(100, 30)),
        (5, generate_text(101, 40)),
        (5, generate_text(101, 40)),
        (6, generate_text(102, 20)),
        (6, generate_text(103, 20)),
        (
            -7,
            "Ünïcödé İß 日本語のテキスト 🙂 a b   c\x00d ▁mark <|endoftext|>  it's\n\n end  ",
        ),
        (2**62, generate_text(104, 30_000)),
        (8, "z" * 5_000),
    ]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to test for name collisions."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, rows, "doc_id long, text string")
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def shingles_of(text: str | None, shingle_size: int = 5) -> list[tuple[str, ...]]:
    """Return the word shingles of a text, in order."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]


def read_supplied_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a supplied table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_tables(data_dir: Path, docs, labels=(), benchmark=()) -> str:
    """Write documents (doc_id, text), labels (doc_id, toxic) and benchmark items (item_id, text) as Parquet."""
    long, string = pa.int64(), pa.string()
    doc_rows = [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in docs
    ]
    for name, rows, columns in (
        (
            "documents",
            doc_rows,
            {
                "doc_id": long,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": long,
            },
        ),
        ("labels", labels, {"doc_id": long, "toxic": pa.int32()}),
        ("benchmark", benchmark, {"item_id": long, "text": string}),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_corpus_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame's leading columns and their rows match the named SQL query's result in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql_for(query_name))
        expected = result.fetchall()
        assert expected and df.columns[: len(result.columns)] == result.columns
        assert_rows(df.select(*result.columns), expected)
