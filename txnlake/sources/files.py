"""File operations that the DataFrame API doesn't provide, on any Spark-accessible file system.

This module handles only paths and small metadata files, never table data.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from operator import attrgetter
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from txnlake.session import create_local_df

_PARALLEL_MOVES = 16
_MOVES_PER_TASK = 500
_RECEIPT_FILE = "_RECEIPT"

# Regex (pattern, replacement) pairs that map a staging-relative path to its final path.
RenameRules = Sequence[tuple[str, str]]


class Folder:
    """A directory on a Hadoop file system. Methods accept and return paths relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._java("hadoop.fs.Path")
        self._fs = self._new_path(uri).getFileSystem(self._configuration)
        self.uri = self._fs.makeQualified(self._new_path(uri)).toString().rstrip("/")

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def create(self, path: str = "") -> None:
        """Create this directory, or a subdirectory, if it doesn't exist."""
        self._fs.mkdirs(self._path(path))

    def has_file(self, suffixes: tuple[str, ...], path: str = "") -> bool:
        """Check recursively for a file with one of the suffixes, stopping at the first match."""
        if not self.exists(path):
            return False
        files = self._fs.listFiles(self._path(path), True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(suffixes):
                return True
        return False

    def size(self, path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a Hadoop glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Stringifying the array in the JVM takes one Py4J call instead of several per path.
        paths = self._java("hadoop.fs.FileUtil.stat2Paths")(statuses)
        joined_paths = self._java("commons.lang3.ArrayUtils.toString")(paths)[1:-1]
        return sorted(path[1:] for path in f",{joined_paths}".split(f",{self.uri}")[1:])

    def read_text(self, path: str) -> str | None:
        """Read a small UTF-8 file, or return None if it doesn't exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file using `write_bytes`."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a small file, so readers never see partial content."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.install({temp_path: path})

    def move(self, moves: Mapping[str, str]) -> None:
        """Move files to unused paths, tolerating a concurrent job making the same moves."""

        def rename(source, target) -> None:
            try:
                if self._fs.rename(source, target):
                    return
                cause = None
            except Py4JJavaError as error:
                cause = error
            if self._fs.exists(source) or not self._fs.exists(target):
                raise OSError(f"could not move {source} to {target}") from cause

        self._rename_all(moves, rename)

    def move_in(
        self, staging_dir: str, depth: int, rename_rules: RenameRules = ()
    ) -> set[str]:
        """Move data files `depth` levels below `staging_dir` and return their target directories.

        If there are enough files to fill a task, the executors list and move them. The driver moves
        any remaining files one directory at a time, e.g. when only Hadoop can access the storage.
        """

        def get_target_path(path: str) -> str:
            path = path.removeprefix(f"{staging_dir}/")
            for pattern, replacement in rename_rules:
                path = re.sub(pattern, replacement, path)
            return path

        leaf_dirs = self.glob(staging_dir + "/[^_.]*" * depth)
        if num_tasks := self._file_count(staging_dir) // _MOVES_PER_TASK:
            _move_files_on_executors(
                self._spark, self.uri, leaf_dirs, get_target_path, num_tasks
            )
        for leaf_dir in leaf_dirs:
            if staged_files := self.glob(f"{_escape_glob(leaf_dir)}/[^_.]*"):
                self.move({file: get_target_path(file) for file in staged_files})
        return set(map(get_target_path, leaf_dirs))

    @contextmanager
    def landing(self, depth: int, rename_rules: RenameRules) -> Iterator[str]:
        """Yield a hidden staging directory; commit its files on success, discard them on failure.

        A commit marker is written before the first move. If the commit is interrupted, the marker
        and the remaining files are left in place for `finish_landings` to complete it.
        """
        staging_dir = f"_landing-{uuid.uuid4().hex}"
        staging_path = self._path(staging_dir)
        try:
            yield staging_dir
        except BaseException:
            self._fs.delete(staging_path, True)
            raise
        self.write_text(f"{staging_dir}/{_RECEIPT_FILE}", "")
        self.move_in(staging_dir, depth, rename_rules)
        self._fs.delete(staging_path, True)

    def finish_landings(self, depth: int, rename_rules: RenameRules) -> None:
        """Complete every started `landing` commit, so readers don't see partial writes."""
        for commit_marker in self.glob(f"_landing-*/{_RECEIPT_FILE}"):
            self.move_in(dirname(commit_marker), depth, rename_rules)

    def install(self, moves: Mapping[str, str]) -> None:
        """Overwrite each target with its fully written source, using one atomic rename per file."""
        get_file_context = self._java("hadoop.fs.FileContext.getFileContext")
        context = get_file_context(self._fs.getUri(), self._configuration)
        rename_enum = self._java("hadoop.fs.Options.Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._rename_all(
            moves, lambda source, target: context.rename(source, target, options)
        )

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Yield a hidden, uniquely named temporary subdirectory and delete it on exit."""
        temp_dir = f"_work-{uuid.uuid4().hex}"
        temp_path = self._path(temp_dir)
        self._fs.mkdirs(temp_path)
        try:
            yield temp_dir
        finally:
            self._fs.delete(temp_path, True)

    def _file_count(self, path: str) -> int:
        """Count the files under a directory, returning 0 if another job has deleted it."""
        try:
            return self._fs.getContentSummary(self._path(path)).getFileCount()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return 0

    def _rename_all(self, moves: Mapping[str, str], rename_fn) -> None:
        parent_dirs = {dirname(target) for target in moves.values()}
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self.create, parent_dirs))
            list(
                pool.map(
                    rename_fn, map(self._path, moves), map(self._path, moves.values())
                )
            )

    def _path(self, path: str):
        return self._new_path(f"{self.uri}/{path}")

    def _java(self, name: str):
        return _resolve_jvm_name(self._spark._jvm, f"org.apache.{name}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session without that setting gets a temporary folder, which ends with the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{_get_local_root().name}"


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `get_shared_root`."""
    return f"{get_shared_root(spark)}/txnlake/{prefix}-{uuid.uuid4().hex}"


@cache
def _resolve_jvm_name(jvm, name: str):
    """Resolve a Java class or static method. Cached, as each name part needs a classpath search."""
    return attrgetter(name)(jvm)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="txnlake-", ignore_cleanup_errors=True)


def _move_files_on_executors(
    spark: SparkSession,
    uri: str,
    leaf_dirs: Sequence[str],
    get_target_path: Callable[[str], str],
    num_tasks: int,
) -> None:
    """Move the files in `leaf_dirs` on a best-effort basis, using PyArrow file systems."""
    arrow_uri = quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")

    # Nested functions are serialized by value, so executors don't need this package installed.
    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with suppress(OSError, pa.ArrowException):
            fs, root = FileSystem.from_uri(arrow_uri)
            for leaf_dir in (
                path for batch in batches for path in batch["name"].to_pylist()
            ):
                entries = fs.get_file_info(FileSelector(f"{root}/{leaf_dir}"))
                paths = [
                    f"{leaf_dir}/{f.base_name}"
                    for f in entries
                    if f.base_name[0] not in "_."
                ]
                yield pa.record_batch({"name": pa.array(paths, pa.string())})

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException):
                fs, root = FileSystem.from_uri(arrow_uri)
                moves = {
                    path: f"{root}/{get_target_path(path)}"
                    for path in batch["name"].to_pylist()
                }
                for parent_dir in set(map(dirname, moves.values())):
                    fs.create_dir(parent_dir)
                for source, target in moves.items():
                    fs.move(f"{root}/{source}", target)
            yield batch

    files_df = create_local_df(spark, zip(leaf_dirs), "name string").mapInArrow(
        list_files, "name string"
    )
    moved_df = files_df.repartition(num_tasks, "name").mapInArrow(
        move_files, "name string"
    )
    moved_df.write.save(format="noop", mode="append")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
