"""Run batch functions over texts on the executors, in slices of bounded size."""

import functools
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.arrays import split_by_size
from marquee.runtime import filesystem
from marquee.runtime.workspace import get_shared_root

SLICE_BYTES = 4 << 20

# Several copies of each Arrow batch are held off-heap, so cap the batch size at just under two slices.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


@functools.cache
def _ship_package(context: SparkContext, root: str) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{filesystem.create_temp_folder(context, f'{root}/marquee')}/marquee-{uuid.uuid4().hex}.zip"
    filesystem.create_file(context, path, archive.getvalue())
    context.addPyFile(path)


def prepare_workers(spark: SparkSession) -> None:
    """Ship marquee to the executors and cap the Arrow batch size unless it is already configured.

    Shipping is skipped if marquee was imported from an archive, since the executors already have it.
    """
    _ship_package(spark.sparkContext, get_shared_root(spark))
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Workers reuse it, including its cached state, across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def _split_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. Individual texts are never split."""
    return (
        batch[span]
        for batch in batches
        for span in _split_by_text_bytes(batch["text"], target_bytes)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column. It must return columns in schema order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch), schema=arrow_schema)
            for batch in slice_batches(batches, target_bytes)
        )

    return df.mapInArrow(map_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts. ``func`` must return one value per text."""

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[span]) for span in _split_by_text_bytes(texts, SLICE_BYTES)]
        )

    return apply
