"""Partitioned tables with partition-level reads and overwrites."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from txnlake.errors import FormatUnavailableError, MissingInputError
from txnlake.schema import to_ddl
from txnlake.session import create_local_df, settings
from txnlake.sources.files import Folder, get_shared_root

FORMATS = ("parquet", "delta")
DATA_FILE_GLOB = "[^_.]*"

# Maps partition columns to the values that a read or overwrite is restricted to.
PartitionFilter = Mapping[str, Collection]

# Splitting large partitions requires AQE, which stateful streams disable. Small writes are
# dominated by file open latency, so they shouldn't be coalesced into a single task either.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.files.openCostInBytes": "512k",
}
# High enough that two large partitions rarely share a task. AQE coalesces small shuffle partitions.
_MIN_WRITE_BUCKETS = 256


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "append",
    file_format: str = "parquet",
    rebalance: bool = True,
    **options: str,
) -> None:
    """Write a DataFrame to partition directories, as Snappy-compressed Parquet by default.

    "overwrite" replaces only the partitions present in `df` (dynamic partition overwrite). Rows are
    rebalanced first, so a small partition becomes one file and a large one is split into tasks of
    the session's advisory partition size. Data that is already partitioned can skip the rebalance.
    """
    spark = df.sparkSession
    if rebalance:
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_WRITE_BUCKETS
        )
        df = df.hint("rebalance", num_partitions, *partition_by)
    defaults = {
        "compression": "none" if file_format == "text" else "snappy",
        "partitionOverwriteMode": "dynamic",
    }
    with settings(spark, _WRITE_SETTINGS):
        df.write.save(
            path, file_format, mode, list(partition_by), **(defaults | options)
        )


def load(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: str,
    **options: str,
) -> DataFrame:
    """Read paths with an explicit schema, using one listing task per core, not per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.load(list(paths), file_format, schema, **options)


def require_format(spark: SparkSession, file_format: str) -> None:
    """Fail fast if the session can't write tables in the given format."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown table format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    extensions = spark.conf.get("spark.sql.extensions", None) or ""
    if file_format == "delta" and "DeltaSparkSessionExtension" not in extensions:
        raise FormatUnavailableError(
            "this session can't write Delta tables: put the delta-spark package on the classpath "
            "and io.delta.sql.DeltaSparkSessionExtension in spark.sql.extensions, or choose parquet"
        )


def partition_glob(columns: Sequence[str], scope: PartitionFilter) -> str:
    """Build a glob pattern for the partition directories matching `scope`."""
    segments = []
    for column in columns:
        values = _validate_partition_values(scope[column]) if column in scope else ["*"]
        value_pattern = values[0] if len(values) == 1 else "{" + ",".join(values) + "}"
        segments.append(f"{column}={value_pattern}")
    return "/".join(segments)


def parse_partition_value(path: str, column: str) -> str:
    """Extract a partition column's value from a relative Hive-style path."""
    return f"/{path}".partition(f"/{column}=")[2].partition("/")[0]


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary copy of `df` on shared storage, so its source can be safely overwritten."""
    spark = df.sparkSession
    shared_root = Folder(spark, get_shared_root(spark))
    with shared_root.workspace() as temp_dir:
        path = f"{shared_root.uri}/{temp_dir}/rows"
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet or Delta table. Concurrent writers are not supported.

    Methods take a partition filter (`scope`) as keyword arguments, such as `dt=["2026-06-01"]`.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        require_format(self.spark, self.file_format)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing Parquet table. Partition values are read verbatim as strings."""
        folder = Folder(spark, path)
        leaf_dir = ""
        partition_by = []
        if not folder.exists():
            raise MissingInputError(f"there is no table at {path}")
        while subdirs := folder.glob(f"{leaf_dir}{DATA_FILE_GLOB}=*"):
            partition_by.append(subdirs[0].removeprefix(leaf_dir).partition("=")[0])
            leaf_dir = f"{subdirs[0]}/"
        schema = spark.read.parquet(f"{path}/{leaf_dir}").schema
        for column in partition_by:
            schema = schema.add(column, StringType())
        return cls(spark, path, schema.toDDL(), tuple(partition_by))

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        return {field.name: field.dataType.simpleString() for field in fields}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def values(self, column: str, **scope: Collection) -> list[str]:
        """Return a partition column's distinct values within `scope`, including empty partitions."""
        return sorted(
            {parse_partition_value(path, column) for path in self._leaves(scope)}
        )

    def read(self, **scope: Collection) -> DataFrame:
        """Read rows matching `scope`, with partition pruning. A missing table reads as empty."""
        partition_dirs = self._leaves(scope)
        if not partition_dirs:
            return create_local_df(self.spark, [], self.schema)
        if self.file_format == "delta":
            df = self.spark.read.load(self.path, "delta")
        elif scope.keys().isdisjoint(self.partition_by):
            df = load(self.spark, [self.path], "parquet", self.schema)
        else:
            paths = [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
            df = load(self.spark, paths, "parquet", self.schema, basePath=self.path)
        for column, values in scope.items():
            df = df.filter(col(column).isin(list(values)))
        return df.select(*self.columns)

    def stream(self) -> DataFrame:
        """Stream rows from the table's existing and newly written files."""
        reader = self.spark.readStream.format(self.file_format)
        if self.file_format == "delta":
            return reader.load(self.path, ignoreChanges=True)
        if not self.folder.exists():
            self.folder.create()
        # Micro-batches put partition columns last, even if no partitions exist at stream start.
        data_columns = [name for name in self.types if name not in self.partition_by]
        read_schema = to_ddl(
            {name: self.types[name] for name in (*data_columns, *self.partition_by)}
        )
        return reader.load(
            self.path, schema=read_schema, ignoreMissingFiles=True
        ).select(*self.columns)

    def write(self, df: DataFrame, mode: str = "append", **options) -> None:
        """Append `df`, or in "overwrite" mode replace the partitions present in it."""
        if mode == "overwrite" and not self.partition_by:
            # Spark would overwrite the entire directory, including any unrelated files.
            if any(
                not name.startswith("part-")
                for name in self.folder.glob(DATA_FILE_GLOB)
            ):
                raise FileExistsError(
                    f"{self.path} holds files that aren't part of this table"
                )
        typed_df = df.selectExpr(
            [f"CAST(`{name}` AS {dtype})" for name, dtype in self.types.items()]
        )
        write_partitioned(
            typed_df, self.path, self.partition_by, mode, self.file_format, **options
        )

    def replace(self, df: DataFrame, **scope: Collection) -> None:
        """Replace all partitions matching `scope` with `df`, whose rows must all match `scope`.

        Unlike a dynamic partition overwrite, this also truncates partitions that receive no rows.
        """
        if not scope or not scope.keys() <= set(self.partition_by):
            raise ValueError(
                f"the scope must name partition columns, out of {self.partition_by}"
            )
        if all(scope.values()):
            self._write_empty(self._overwrite(df, scope))

    def copy_to(self, path: str, **scope: Collection) -> None:
        """Copy the partitions matching `scope` (default: all) to `path`, overwriting them there.

        Partitions that exist only in the target, such as archived dates, are left unchanged.
        """
        if not self.folder.exists():
            raise MissingInputError(f"there is no table at {self.path}")
        target = dataclasses.replace(self, path=path)
        stale_partitions = target._overwrite(self.read(**scope), scope, rebalance=False)
        target._write_empty(stale_partitions.intersection(self._leaves(scope)))

    def _overwrite(self, df: DataFrame, scope: PartitionFilter, **options) -> set[str]:
        """Overwrite with `df` and return the partitions in `scope` that still hold stale data."""
        if self.file_format == "delta":
            predicates = (
                f"{column} IN ({str(_validate_partition_values(values))[1:-1]})"
                for column, values in scope.items()
            )
            condition = " AND ".join(predicates) or "true"
            self.write(
                df, "overwrite", partitionOverwriteMode="static", replaceWhere=condition
            )
            return set()
        existing_files = self._files(scope)
        self.write(df, "overwrite", **options)
        # File names are unique per write, so a leftover file means its partition received no rows.
        stale_files = existing_files & self._files(scope) if existing_files else set()
        return {dirname(file) for file in stale_files}

    def _write_empty(self, partition_dirs: Collection[str]) -> None:
        for partition_dir in partition_dirs:
            empty_df = create_local_df(self.spark, [], self.schema).drop(
                *self.partition_by
            )
            empty_df.write.parquet(f"{self.path}/{partition_dir}", mode="overwrite")

    def _leaves(self, scope: PartitionFilter) -> list[str]:
        if not all(scope.values()):
            return []
        return self.folder.glob(partition_glob(self.partition_by, scope))

    def _files(self, scope: PartitionFilter) -> set[str]:
        return set(
            self.folder.glob(
                f"{partition_glob(self.partition_by, scope)}/{DATA_FILE_GLOB}"
            )
        )


def _validate_partition_values(values: Collection) -> list[str]:
    """Return partition values as strings, validated to prevent path traversal."""
    string_values = sorted({str(value) for value in values})
    for string_value in string_values:
        if not re.fullmatch(r"[\w+-]+", string_value):
            raise ValueError(f"{string_value!r} can't be used to select a partition")
    return string_values
