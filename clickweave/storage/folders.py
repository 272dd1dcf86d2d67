"""Folders on any Hadoop-compatible file system, and per-run scratch space."""

import json
import tempfile
import uuid
from bisect import bisect
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Folder:
    """A folder on local disk, HDFS or an object store, with small JSON metadata files to track progress."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """The names directly inside the folder; none if it does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def note(self, name: str) -> Any:
        """Read the value in ``<name>.json``, or return ``None`` if the file does not exist."""
        file_system, path = (self / f"{name}.json")._locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def record(self, name: str, value: Any) -> None:
        """Atomically write ``value`` to ``<name>.json``, which must not already exist."""
        file_system, path = (self / f"{name}.json")._locate()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, default=str).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} already records '{name}': is another run at work?"
            )

    def last_number(self) -> int:
        """Return the last number in a log of ``1.json``, ``2.json`` and so on, or 0 if it is empty.

        Uses exponential search to avoid listing a long log.
        """
        upper_bound = 1
        while (self / f"{upper_bound}.json").exists():
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda number: not (self / f"{number}.json").exists(),
        )

    def unfinished(self, started: str, finished: str) -> list[str]:
        """Return the names that have a ``<name>.<started>`` marker but no ``<name>.<finished>`` marker."""
        files = set(self.names())
        names = (
            file.removesuffix(f".{started}.json")
            for file in files
            if file.endswith(f".{started}.json")
        )
        return sorted(name for name in names if f"{name}.{finished}.json" not in files)

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A uniquely named folder created by this run. It is the only kind of folder a run may delete."""

    def __init__(self, parent: Folder, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.folder = parent / self.name
        self._file_system, self._path = self.folder._locate()
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder shared by all executors. It is deleted when the ``scratch_scope`` or application exits."""
    return _create_scratch_folder(spark, purpose).folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder for a query's output tables: ``output_dir`` if given, otherwise a scratch folder."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back.

    Use this to compute a reused result once, or to truncate lineage in a loop. Unlike a cache, the
    table survives executor loss, and Spark knows its size when it plans a join.
    """
    return _stored(rows, scratch_folder(rows.sparkSession, "step"))


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = scratch_folder(rows.sparkSession, "step")
        with scratch_scope():
            return _stored(job(rows, *args, **kwargs), result_folder)

    return wrapper


class IterationCheckpoint:
    """Checkpoint a loop's state to a scratch table. Each new checkpoint deletes the previous one."""

    def __init__(self):
        self._current: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, _create_scratch_folder(
            rows.sparkSession, "pass"
        )
        checkpointed = _stored(rows, self._current.folder)
        if previous:
            previous.remove()
        return checkpointed


def _create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    scratch = TemporaryFolder(Folder(spark, _get_shared_scratch_root(spark)), purpose)
    if scope := _scratch_scope.get():
        scope.callback(scratch.remove)
    else:
        scratch.remove_at_exit()
    return scratch


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return root or _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="clickweave-")
