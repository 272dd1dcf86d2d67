"""Session and identity tables that merge new batches incrementally, without rescanning their history.

Every row records the batch that created it and the last batch that updated it. Merges are idempotent:
reapplying a batch ID is a no-op, and an interrupted merge is completed by the next one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.marts import identity, schemas, sessions
from clickweave.marts.warehouse import (
    SESSION_DATE,
    DatePartitionedTable,
    with_session_date,
)
from clickweave.operators.joins import join_null_safe
from clickweave.storage.folders import Folder, materialize
from clickweave.storage.tables import MergingTable, to_ddl

_AUDIT_COLUMNS = {"created_by": "string", "changed_by": "string"}

# Number of blocks the session index is sorted into, and how many consecutive session numbers map to one block.
_INDEX_BLOCKS = 4096
_NUMBERS_PER_BLOCK = 65_536


def merge_action(batch_id: str) -> Column:
    """Label a stored row as ``inserted``, ``updated`` or ``kept`` (unchanged) by the latest batch."""
    return (
        F.when(F.col("created_by") == batch_id, "inserted")
        .when(F.col("changed_by") == batch_id, "updated")
        .otherwise("kept")
        .alias("merge_action")
    )


class SessionIndex:
    """Index from session key hash to date partitions. Lookups may return false positives, never false negatives.

    Trackers number sessions by their start second. Sorting the index by blocks of those numbers lets a lookup skip
    the Parquet row groups outside the batch's dates. Other numbering schemes give the same results, but more slowly.
    """

    def __init__(self, folder: Folder):
        self._table = MergingTable(
            folder, f"block int, key bigint, {SESSION_DATE} date", self._sorted
        )

    def exists(self) -> bool:
        return self._table.version() > 0

    def rewrite(self, summaries: DataFrame) -> None:
        self._table.rewrite(self._entries(summaries))

    def add(self, summaries: DataFrame) -> set[str]:
        """Index the given sessions and return the date partitions that may already contain any of them."""
        entries = materialize(self._entries(summaries))
        blocks = [block for (block,) in entries.select("block").distinct().collect()]
        matches = (
            self._table.read_unmerged()
            .where(F.col("block").isin(blocks))
            .join(entries, "key", "left_semi")
        )
        days = {
            str(day) for (day,) in matches.select(SESSION_DATE).distinct().collect()
        }
        self._table.add(entries)
        return days

    @staticmethod
    def _entries(summaries: DataFrame) -> DataFrame:
        session_number = (
            "zeroifnull(try_cast(substring_index(session_id, '.', -1) AS bigint))"
        )
        block = F.expr(
            f"int(pmod({session_number} div {_NUMBERS_PER_BLOCK}, {_INDEX_BLOCKS})) AS block"
        )
        entries = with_session_date(summaries).select(
            block, F.xxhash64(*sessions.SESSION_KEY), SESSION_DATE
        )
        return entries.toDF("block", "key", SESSION_DATE).sortWithinPartitions("block")

    @staticmethod
    def _sorted(entries: DataFrame) -> DataFrame:
        return (
            entries.repartitionByRange("block", "key")
            .distinct()
            .sortWithinPartitions("block")
        )


class SessionStore(DatePartitionedTable):
    """``fct_sessions`` partitioned by start date, always equal to a full refresh over all events merged so far.

    ``first_hit`` stores the timestamp of the hit that set the channel. This makes each stored row a complete
    session summary, so late-arriving events can be merged directly into it, however late they are.
    """

    COLUMNS = {
        **schemas.FCT_SESSIONS,
        "first_hit": "struct<event_timestamp:bigint,source:string,medium:string,campaign:string>",
        **_AUDIT_COLUMNS,
    }

    def __init__(self, folder: Folder):
        super().__init__(folder, self.COLUMNS)
        self._index = SessionIndex(
            Folder(folder.spark, f"{folder.path.rstrip('/')}_index")
        )

    def load(self, staged: DataFrame, batch_id: str) -> None:
        """Overwrite the table with sessions built from the staged events, and rebuild the index."""
        self.rewrite(
            self._as_stored(
                _with_null_created_by(sessions.summarize_sessions(staged)), batch_id
            )
        )
        self._index.rewrite(self.read())

    def merge(self, staged: DataFrame, batch_id: str) -> list[str]:
        """Merge staged events, rewriting only the old and new date partitions of the affected sessions.

        Returns the rewritten dates. A sidecar index locates the affected sessions, so other partitions are not read.
        """
        return self.apply_once(
            batch_id,
            lambda: self._merged_days(
                materialize(sessions.summarize_stored_events(staged, staged)), batch_id
            ),
        )

    def merge_values(self, event_values: DataFrame, batch_id: str) -> list[str]:
        """Like ``merge``, but for the output of ``sessions.extract_event_values``. Scans the input once."""
        return self.apply_once(
            batch_id,
            lambda: self._merged_days(
                sessions.summarize_event_values(event_values), batch_id
            ),
        )

    def _merged_days(
        self, summaries: DataFrame, batch_id: str
    ) -> tuple[DataFrame, set[str]]:
        incoming = _with_null_created_by(summaries)
        if not self._index.exists() and self.partitions():
            self._index.rewrite(self.read())
        # A merged session starts on either its stored date or the date of its new events; the index now covers both.
        candidate_days = self._index.add(incoming)
        candidates = self.read_partitions(lambda day: day in candidate_days).select(
            *sessions.SESSION_KEY, SESSION_DATE
        )
        # The keys are enough to find the stored sessions this batch updates. Only those need to be re-aggregated.
        matched_keys = materialize(
            _join_on_session_key(candidates, incoming, "left_semi")
        )
        matched_days = set(self.partitions_of(matched_keys))
        changed = incoming
        if matched_days:
            combined = (
                self.read_partitions(lambda day: day in matched_days)
                .selectExpr(*incoming.columns)
                .union(incoming)
            )
            merged = materialize(
                sessions.merge_summaries(
                    _join_on_session_key(combined, matched_keys, "left_semi")
                )
            )
            changed = _join_on_session_key(
                incoming, matched_keys, "left_anti"
            ).unionByName(merged)
        upserts = self._as_stored(changed, batch_id)
        affected_days = matched_days.union(self.partitions_of(upserts))
        # Unchanged rows are already clustered by date. Clustering the upserts too avoids shuffling large partitions.
        unchanged = _join_on_session_key(
            self.read_partitions(lambda day: day in affected_days),
            matched_keys,
            "left_anti",
        )
        return (
            unchanged.unionByName(upserts.hint("rebalance", SESSION_DATE)),
            affected_days,
        )

    def _as_stored(self, summaries: DataFrame, batch_id: str) -> DataFrame:
        facts = sessions.add_channel_grouping(sessions.add_derived_columns(summaries))
        return with_session_date(
            _with_audit_columns(facts, batch_id).selectExpr(*self.COLUMNS)
        )


class IdentityStore(MergingTable):
    """``dim_customer_identity``, always equal to a full refresh over all sessions merged so far.

    An ID evicted from a list of most recent IDs can only re-enter it with a newer timestamp, so a merge needs
    no history beyond the stored lists. Sessions must be final when they are merged.
    """

    def __init__(self, folder: Folder):
        columns = {
            **schemas.DIM_CUSTOMER_IDENTITY,
            **_AUDIT_COLUMNS,
            "version": "bigint",
        }
        super().__init__(folder, to_ddl(columns), self._per_customer)

    def load(self, facts: DataFrame, batch_id: str) -> None:
        """Overwrite the table with customer identities built from the given sessions."""
        self.rewrite(self._as_stored(facts, batch_id))

    def upsert(self, facts: DataFrame, batch_id: str) -> None:
        """Upsert identities from new sessions. Cost scales with the batch's customers, not with the table size."""
        self.add(materialize(self._as_stored(facts, batch_id)), batch_id)

    def _as_stored(self, facts: DataFrame, batch_id: str) -> DataFrame:
        customers = _with_audit_columns(
            _with_null_created_by(identity.customer_identities(facts)), batch_id
        )
        return customers.withColumn("version", F.lit(self.version() + 1).cast("bigint"))

    @staticmethod
    def _per_customer(df: DataFrame) -> DataFrame:
        provenance = df.groupBy("customer_id").agg(
            F.min_by("created_by", "version").alias("created_by"),
            F.max_by("changed_by", "version").alias("changed_by"),
            F.max("version").alias("version"),
        )
        return identity.merge_identities(df).join(provenance, "customer_id")


def _join_on_session_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return join_null_safe(
        left, right.select(*sessions.SESSION_KEY), sessions.SESSION_KEY, how
    )


def _with_null_created_by(df: DataFrame) -> DataFrame:
    return df.withColumn("created_by", F.lit(None).cast("string"))


def _with_audit_columns(df: DataFrame, batch_id: str) -> DataFrame:
    return df.withColumns(
        {
            "created_by": F.coalesce("created_by", F.lit(batch_id)),
            "changed_by": F.lit(batch_id),
        }
    )
