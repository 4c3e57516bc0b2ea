"""Read and write CSV files with headers: the Latin-1 code lookup tables and the film ID ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from marquee import schemas
from marquee.operators.cleaning import require_columns
from marquee.sources.tables import Table

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write Latin-1 CSV files to a new directory. Characters outside Latin-1 are replaced with '?'."""
    df.write.options(quoteAll="true", **_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a Latin-1 CSV file or directory, matching them by header name.

    ``aliases`` maps alternative header names to schema names. Lines may end in LF or CRLF. Only empty strings
    are read as null, so the code ``NA`` is preserved. A missing column or malformed value raises an error.
    """
    reader = spark.read.options(
        multiLine="true", mode="FAILFAST", enforceSchema="false", **_CSV_OPTIONS
    )
    header = reader.csv(path).columns
    names = [(aliases or {}).get(raw_name, raw_name) for raw_name in header]
    require_columns(names, schema)
    column_types = {field.name: field.dataType for field in schema}
    fields = [
        StructField(raw_name, column_types.get(name, schemas.STRING))
        for raw_name, name in zip(header, names)
    ]
    return (
        reader.schema(StructType(fields)).csv(path).toDF(*names).select(*schema.names)
    )


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the ledger table: a directory of single-column CSV files with the IDs of films loaded into silver."""
    return Table(
        spark,
        path,
        schemas.LEDGER,
        format="csv",
        options={"header": "true", "enforceSchema": "false"},
    )
