"""Plain Parquet tables that support full overwrites, partition overwrites and incremental merges."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from clickweave.operators.joins import join_null_safe
from clickweave.spark import with_settings
from clickweave.storage.folders import Folder, TemporaryFolder, materialize

# Spark's folder name for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Below this many rows per file, a shuffle is worth its cost to avoid small files.
_MIN_ROWS_PER_FILE = 5000
# A task keeps one file open per partition up to this limit, and only then falls back to sorting its rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# Small row groups bound each open file's buffer, and let the few days that a run reads split across many tasks.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a ``{column: type}`` mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def is_clustered(rows: DataFrame, partition_col: str) -> bool:
    """Return whether these materialized rows can be written to reasonably sized files without a shuffle."""
    return _estimate_mean_row_counts(rows, partition_col).per_file >= _MIN_ROWS_PER_FILE


def coalesce_for_writing(rows: DataFrame, partition_col: str) -> tuple[DataFrame, bool]:
    """Coalesce materialized rows if needed to avoid small files, and return ``(rows, clustered)``.

    Large enough tasks write full files regardless of row order, so small tasks are coalesced. If that would leave
    cores idle, the rows are returned unchanged for a shuffle, whose size is bounded by the core and partition counts.
    """
    row_counts = _estimate_mean_row_counts(rows, partition_col)
    if row_counts.per_file >= _MIN_ROWS_PER_FILE:
        return rows, True
    num_tasks = int(row_counts.per_partition // _MIN_ROWS_PER_FILE)
    if num_tasks < rows.sparkSession.sparkContext.defaultParallelism:
        return rows, False
    # Sort within each small task before coalescing, so that the writer does not switch files on every row.
    return rows.sortWithinPartitions(partition_col).coalesce(num_tasks), True


def overwrite_table(
    rows: DataFrame, folder: Folder, partition_col: str | None = None, **options: bool
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back.

    If the table exists, the new rows are materialized first, so a failure to compute them leaves it intact.
    ``options`` are passed to the table's ``rewrite``.
    """
    table = (
        PartitionedTable(folder, rows.schema, partition_col)
        if partition_col
        else Table(folder, rows.schema)
    )
    table.rewrite(materialize(rows) if table.exists() else rows, **options)
    return table.read().select(*rows.columns)


def _estimate_mean_row_counts(rows: DataFrame, partition_col: str) -> Row:
    """Estimate the mean row count ``per_partition`` and ``per_file`` for a write without a shuffle."""
    file_row_counts = rows.groupBy(F.spark_partition_id(), partition_col).count()
    per_partition = F.try_divide(
        F.sum("count"), F.size(F.collect_set(F.struct(partition_col)))
    )
    means = {"per_file": F.avg("count"), "per_partition": per_partition}
    return file_row_counts.agg(
        *(F.zeroifnull(mean).alias(name) for name, mean in means.items())
    ).first()


def _disable_list_statistics_options(schema: StructType) -> dict[str, str]:
    """Build writer options that disable array statistics, which cost time per element and are unused by filters."""

    def iter_leaf_paths(path: str, data_type: DataType) -> Iterator[str]:
        if isinstance(data_type, ArrayType):
            yield from iter_leaf_paths(f"{path}.list.element", data_type.elementType)
        elif isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_paths(f"{path}.{field.name}", field.dataType)
        else:
            yield path

    array_columns = (
        column for column in schema if isinstance(column.dataType, ArrayType)
    )
    paths = (
        path
        for column in array_columns
        for path in iter_leaf_paths(column.name, column.dataType)
    )
    return {
        f"parquet.{kind}.statistics.enabled#{path}": "false"
        for path in paths
        for kind in ("column", "size")
    }


@dataclass(frozen=True)
class Table:
    """A Parquet table in one folder. Reading it before the first write returns an empty DataFrame."""

    folder: Folder
    schema: str | StructType

    def exists(self) -> bool:
        return self.folder.exists()

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def read(self) -> DataFrame:
        return self._scan([self.folder.path] if self.exists() else [])

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        rows.write.mode("overwrite").parquet(self.folder.path)

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.folder.path).parquet(*paths)
            if paths
            else reader.parquet()
        )


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by the column ``partition``. Partition values are passed and returned as strings.

    Writes shuffle rows by partition unless they are ``clustered``: read directly from a table with the same
    partitioning, or verified by ``is_clustered``. Clustered rows are written without a shuffle or sort.
    """

    partition: str

    def partitions(self) -> list[str]:
        """Return the partition values in ascending order, from a single listing of the table's folder."""
        return sorted(self._folders())

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions that match ``predicate``, without listing the files of the others."""
        return self._scan(
            [
                folder.path
                for value, folder in self._folders().items()
                if predicate(value)
            ]
        )

    def newest(
        self, predicate: Callable[[str], bool] = lambda value: True
    ) -> str | None:
        """Return the greatest partition value that matches ``predicate`` and has rows."""
        folders = self._folders()
        candidates = sorted(filter(predicate, folders), reverse=True)
        return next(
            (
                value
                for value in candidates
                if not self._scan([folders[value].path]).isEmpty()
            ),
            None,
        )

    def rewrite(self, rows: DataFrame, *, clustered: bool = False) -> None:
        self._write(rows, "overwrite", clustered, partitionOverwriteMode="static")

    def append(self, rows: DataFrame, *, clustered: bool = False) -> None:
        self._write(rows, "append", clustered)

    def replace(
        self,
        rows: DataFrame,
        covering: Collection[str] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``covering``.

        With ``covering``, the rows are read several times, so they should be materialized.
        """
        if covering and not clustered:
            clustered = is_clustered(rows, self.partition)
        self._write(rows, "overwrite", clustered, partitionOverwriteMode="dynamic")
        to_truncate = (
            set(covering).difference(self.partitions_of(rows)) if covering else ()
        )
        for value, folder in self._folders().items() if to_truncate else ():
            if value in to_truncate:
                rows.drop(self.partition).limit(0).write.mode("overwrite").parquet(
                    folder.path
                )

    def apply_once(
        self, change_id: str, compute: Callable[[], tuple[DataFrame, Collection[str]]]
    ) -> list[str]:
        """Idempotently apply a change that depends on the table's own rows, and return the affected partitions.

        ``compute`` returns the new rows and the partitions they replace; a partition without new rows is
        truncated. The new rows are staged before any partition is modified. An interrupted change is recovered
        from the staged copy, and a ``change_id`` that was already applied is skipped. Log entries are numbered,
        so if two writers start from the same version, the second fails instead of overwriting the first.
        """
        log = self.folder / "_changes"
        latest_version = log.last_number()
        if latest_version:
            self._finish(log, log.note(str(latest_version)))
        if log.note(f"{change_id}.applied") is None:
            rows, partitions = compute()
            staging = TemporaryFolder(log, "draft")
            if partitions:
                rows.write.parquet((staging.folder / "rows").path)
            log_entry = {
                "change": change_id,
                "draft": staging.name,
                "partitions": sorted(partitions),
            }
            log.record(str(latest_version + 1), log_entry)
            self._finish(log, log_entry)
            staging.remove()
        return log.note(f"{change_id}.applied")

    def upsert(
        self,
        change_id: str,
        updates: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[str]:
        """Idempotently upsert ``updates``, replacing rows that match on ``keys`` with ``combine(matched, updates)``.

        The keys must determine the partition. ``updates`` is read several times, so it should be materialized.
        """

        def merge_updates() -> tuple[DataFrame, set[str]]:
            affected_partitions = set(self.partitions_of(updates))
            existing = self.read_partitions(lambda value: value in affected_partitions)
            matched, unmatched = (
                join_null_safe(existing, updates.select(*keys), keys, how)
                for how in ("left_semi", "left_anti")
            )
            return unmatched.unionByName(combine(matched, updates)), affected_partitions

        return self.apply_once(change_id, merge_updates)

    def _finish(self, log: Folder, log_entry: dict) -> None:
        applied_marker = f"{log_entry['change']}.applied"
        partitions = log_entry["partitions"]
        if log.note(applied_marker) is None:
            if partitions:
                staging = log / log_entry["draft"] / "rows"
                self.replace(
                    self.folder.spark.read.schema(self.schema).parquet(staging.path),
                    partitions,
                )
            log.record(applied_marker, partitions)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``. Only one value per partition is collected."""
        values = rows.selectExpr(
            f"coalesce(cast({self.partition} AS string), '')"
        ).distinct()
        return sorted(value for (value,) in values.collect())

    def _folders(self) -> dict[str, Folder]:
        prefix = f"{self.partition}="
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return {
            unquote(
                name.removeprefix(prefix).replace(_NULL_PARTITION_VALUE, "")
            ): self.folder
            / name
            for name in names
        }

    def _write(
        self, rows: DataFrame, mode: str, clustered: bool = False, **options: str
    ) -> None:
        options |= _ROW_GROUP_OPTIONS | _disable_list_statistics_options(rows.schema)

        def write_parquet(df: DataFrame) -> None:
            df.write.options(**options).parquet(
                self.folder.path, mode, partitionBy=self.partition
            )

        if clustered:
            with with_settings(rows, _CONCURRENT_WRITER_CONF) as unsorted_rows:
                write_parquet(unsorted_rows)
        else:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            write_parquet(rows.hint("rebalance", self.partition))


@dataclass(frozen=True)
class MergingTable(Table):
    """A keyed merge-on-read table that writes each change as a new segment.

    ``merge`` must reduce any subset of rows to one per key, and give the same result incrementally as in one pass. A
    new segment is compacted with preceding ones only while they are at most twice its size. The amortized cost of a
    change is therefore its row count times a logarithmic factor, and the segment count is logarithmic too. A numbered
    log entry commits each change atomically; folders of obsolete segments are reused.
    """

    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        segments = self._state(self.version())["segments"]
        return (
            self._rows(segments)
            if len(segments) < 2
            else self.merge(self._rows(segments))
        )

    def read_unmerged(self) -> DataFrame:
        """Read all segments without merging them, which avoids a shuffle."""
        return self._rows(self._state(self.version())["segments"])

    def version(self) -> int:
        """Return the number of committed changes."""
        return self._log.last_number()

    def rewrite(self, rows: DataFrame) -> None:
        self._commit(self._settled_version(), None, rows, [])

    def add(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Merge in materialized rows with unique keys, unless ``change_id`` was already applied."""
        version = self._settled_version()
        if change_id and self._log.note(f"{change_id}.applied"):
            return
        retained = self._state(version)["segments"]
        to_compact = []
        row_count = rows.count()
        while retained and retained[-1]["rows"] <= 2 * row_count:
            to_compact.append(retained.pop())
            row_count += to_compact[-1]["rows"]
        self._commit(
            version,
            change_id,
            (
                self.merge(self._rows(to_compact).unionByName(rows))
                if to_compact
                else rows
            ),
            retained,
        )

    @property
    def _log(self) -> Folder:
        return self.folder / "_changes"

    def _state(self, version: int) -> dict:
        return self._log.note(str(version)) or {"change": None, "segments": []}

    def _settled_version(self) -> int:
        """Return the current version, first writing the ``applied`` marker for its change if it is missing."""
        version = self.version()
        change_id = self._state(version)["change"]
        if change_id and not self._log.note(f"{change_id}.applied"):
            self._log.record(f"{change_id}.applied", version)
        return version

    def _rows(self, segments: list[dict]) -> DataFrame:
        paths = ((self.folder / segment["name"]).path for segment in segments)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self, version: int, change_id: str | None, rows: DataFrame, retained: list[dict]
    ) -> None:
        # Readers may still be using the previous version, so its segments must not be overwritten either.
        in_use = {
            segment["name"]
            for offset in (0, 1)
            for segment in self._state(version - offset)["segments"]
        }
        name = next(
            name for index in count() if (name := f"segment-{index}") not in in_use
        )
        segment = Table(self.folder / name, self.schema)
        segment.rewrite(rows)
        segments = [*retained, {"name": name, "rows": segment.read().count()}]
        self._log.record(str(version + 1), {"change": change_id, "segments": segments})
