"""Write web pages as WARC files (ISO 28500), and index WARC records with their offsets and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.frames import split_position, with_running_total
from marquee.operators.columns import with_column_evaluated_once
from marquee.runtime import filesystem
from marquee.runtime.workspace import NO_SUCCESS_FILE, materialize

_BLANK_LINE = "\r\n\r\n"
_MAGIC = "WARC/1."
# The last byte of one record plus the magic prefix of the next. Splitting on this instead of Content-Length lets
# the reader resynchronize after corruption and lets multiple tasks read one file.
_BOUNDARY = "\n" + _MAGIC


def build_resource_record(
    page_id: Column, url: Column, html: Column, captured_at: str
) -> Column:
    """Format a page as a WARC record, without the trailing blank line. A null URL or body is treated as empty."""
    body = F.coalesce(html, F.lit(""))
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "")
    id_hash = F.md5(F.concat_ws(" ", page_id.cast("string"), uri, F.lit(captured_at)))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        ),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(body, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    header_parts = [
        part
        for field, value in headers.items()
        for part in (F.lit(f"\r\n{field}: "), value)
    ]
    return F.concat(F.lit(f"{_MAGIC}1"), *header_parts, F.lit(_BLANK_LINE), body)


def write_replicas(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write (``replica``, ``position``, ``record``) rows to ``folder/replica=<name>``. The folder must not exist.

    Each partition becomes one archive, sorted by position, with the same file name in every replica.
    """
    sorted_df = records.sortWithinPartitions("replica", "position").select(
        "replica", "record"
    )
    options = {**NO_SUCCESS_FILE, "zlib.compress.level": "BEST_SPEED"}
    sorted_df.write.options(**options).partitionBy("replica").text(
        folder, compression, lineSep=_BLANK_LINE
    )


def _header_field(name: str) -> Column:
    return F.regexp_extract("head", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)


def _base32_to_hex(digest: Column) -> Column:
    digits = F.translate(
        digest, "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuv"
    )
    return F.lower(
        F.concat(
            *[
                F.lpad(F.conv(digits.substr(start, 8), 32, 16), 10, "0")
                for start in (1, 9, 17, 25)
            ]
        )
    )


def _matches_declared_digest(block: Column) -> Column:
    """Validate a block against its declared hex SHA-256 or base32 SHA-1 digest. Records with neither pass."""
    declared = F.lower(F.col("declared"))
    expected = F.substring_index(declared, ":", -1)
    return (
        F.when(
            declared.startswith("sha256:") & (F.length(expected) == 64),
            F.sha2(block, 256) == expected,
        )
        .when(
            declared.startswith("sha1:") & (F.length(expected) == 32),
            F.sha1(block) == _base32_to_hex(expected),
        )
        .otherwise(True)
    )


def _scan_record_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each file on record boundaries and return each fragment's size, digest and integrity check result."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"no such replica: {folder}")
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    depth = len(filesystem.path_segments(spark, folder))
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    fragments_df = reader.text(folder, lineSep=_BOUNDARY).select(
        relative_path.alias("archive"), *split_position(), "value"
    )
    fragments_df = with_column_evaluated_once(
        fragments_df, "head", F.substring_index("value", _BLANK_LINE, 1)
    ).select(
        "*",
        F.col("value").cast("binary").alias("raw"),
        F.octet_length("value").alias("size"),
        (F.octet_length("head") + len(_BLANK_LINE)).alias("head_size"),
        _header_field("Content-Length").try_cast("int").alias("block_size"),
        _header_field("WARC-Block-Digest").alias("declared"),
    )
    # Only a file's first fragment keeps the magic prefix, and only its last keeps the final LF. Digests exclude both.
    prefix_length = F.col("value").startswith(_MAGIC).cast("int") * len(_MAGIC)
    end = F.col("size") - F.col("value").endswith(_BLANK_LINE).cast("int")
    raw = F.col("raw")
    trailer = _BLANK_LINE[:-1].encode()
    has_valid_framing = (
        end - F.col("head_size") - len(trailer) == F.col("block_size")
    ) & (F.substring(raw, end - len(trailer) + 1, len(trailer)) == F.lit(trailer))
    is_intact = has_valid_framing & _matches_declared_digest(
        F.substring(raw, F.col("head_size") + 1, F.col("block_size"))
    )
    return fragments_df.select(
        "archive",
        "split",
        "seq",
        (F.col("size") + len(_BOUNDARY)).alias("advance"),
        F.make_valid_utf8(_header_field("WARC-Target-URI")).alias("target_uri"),
        F.unhex(
            F.sha2(F.substring(raw, prefix_length + 1, end - prefix_length), 256)
        ).alias("digest"),
        F.coalesce(is_intact, F.lit(False)).alias("intact"),
    )


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per WARC record under ``folder``. Records are streamed; no file is held in memory.

    Columns are ``archive`` (the path relative to the folder), ``offset`` and ``length`` in uncompressed bytes,
    ``target_uri``, a SHA-256 ``digest``, and ``intact``, which is true if the record matches its declared length
    and digest. Unparseable bytes are reported as a non-intact record. A record whose block contains a line starting
    with the WARC magic prefix is split there into non-intact fragments. A corrupt gzip stream is indexed up to the
    point of corruption. Empty files produce no rows, and a missing folder raises ``FileNotFoundError``.
    """
    fragments_df = with_running_total(
        materialize(_scan_record_fragments(spark, folder)),
        "advance",
        ["split"],
        within=["archive"],
    )
    start = F.greatest(F.col("before") - len(_MAGIC), F.lit(0))
    end = F.least(
        F.col("before") + F.col("advance") - len(_MAGIC),
        F.col("total") - len(_BOUNDARY),
    )
    byte_range_cols = [start.alias("offset"), (end - start).alias("length")]
    return fragments_df.select(
        "archive", *byte_range_cols, "target_uri", "digest", "intact"
    )
