"""Runs NumPy code inside Spark tasks, on blocks of rows whose size in bytes is bounded."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnlake.llm import arrays
from txnlake.sources.files import Folder, new_shared_path

BLOCK_BYTES = 1 << 20
# Fixed per-row overhead, so that a block of empty texts is bounded too.
_ROW_BYTES = 16

_contexts_with_package = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a kernel that yields its results as sequences of columns."""
    make_batch = make_batch_factory(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(make_batch, kernel(batches)), schema)


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
    together: str | None = None,
) -> DataFrame:
    """Apply `kernel` to each block of consecutive rows to produce the columns of `schema`.

    A block holds about `block_bytes` of the column `sized_by`. Adjacent rows with the same value in
    the column `together` are never split across blocks.
    """
    return map_batches(
        df,
        lambda batches: map(
            kernel, _iter_blocks(batches, sized_by, block_bytes, together)
        ),
        schema,
    )


def add_columns(
    df: DataFrame, kernel: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns of `schema`, computed in blocks by a kernel that returns one row per input row.

    Only the inputs leave the JVM. The first must be a string, binary or array column, and its
    lengths determine the block boundaries.
    """
    make_batch = make_batch_factory(df.sparkSession, schema)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in arrays.iter_batch_slices(_sizes(batch.field(0)), BLOCK_BYTES):
                yield make_batch(kernel(*batch[block].flatten())).to_struct_array()

    return_type = StructType.fromDDL(schema)
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result = arrow_udf(apply_kernel, return_type)(input_struct)
    return df.withColumns({name: result[name] for name in return_type.names})


def make_batch_factory(
    spark: SparkSession, schema: str
) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that tasks use to build a record batch of `schema` from its columns."""
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def _sizes(column: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
    sized_by: str,
    block_bytes: int,
    together: str | None,
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        offsets = arrays.lengths_to_offsets(_sizes(batch[sized_by]))
        split_points = np.arange(len(batch))
        if together:
            split_points = arrays.find_runs(batch[together].to_numpy())[0]
            if buffer and buffer[-1][together][-1] == batch[together][0]:
                split_points = split_points[1:]
        start, split_offsets = 0, offsets[split_points]
        while (
            idx := np.searchsorted(
                split_offsets, offsets[start] + block_bytes - buffered_bytes
            )
        ) < len(split_points):
            yield pa.concat_batches([*buffer, batch[start : split_points[idx]]])
            buffer = []
            buffered_bytes = 0
            start = split_points[idx]
        # Copy the remaining rows, since a slice would keep the whole batch in memory.
        buffer.append(pa.concat_batches([batch[start:]]))
        buffered_bytes += offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files("txnlake"), "txnlake"):
            archive.writestr(path, source)
    folder = Folder(spark, new_shared_path(spark, "code"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")
    _contexts_with_package.add(context)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
