"""Consumers that clean topic messages and write them to the staging store or to numbered batches.

Each consumer has its own ``folder``, which acts like a consumer group: it holds the consumer's progress and its
dead-letter messages.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    when,
)

from jobmart.functions.arrival import message_arrival_key, extract_partition_and_offset
from jobmart.functions.postings import keyword_slug
from jobmart.functions.text import default_if_empty
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import bloom_semi_join
from jobmart.operators.merge import RECORD_KEY, merged_observation_count
from jobmart.operators.messages import clean_messages, deduplicate_messages, is_decoded
from jobmart.operators.ordering import sort_with_position, with_group_row_number
from jobmart.schemas import STAGED_POSTING
from jobmart.session import run_concurrently, set_defaults
from jobmart.sources.json_documents import JSON_SETTINGS
from jobmart.sources.keyword_store import KeywordStore
from jobmart.sources.ledger import CommitLog
from jobmart.sources.scratch import cached, materialize
from jobmart.sources.topic import MESSAGE_COLUMNS, MESSAGE_ID, MESSAGE_ORDER, Topic
from jobmart.streaming.batches import BatchTable, process_available_batches

_LOG_COLUMNS = {
    "session_no": "int",
    **{name: MESSAGE_COLUMNS[name] for name in MESSAGE_ORDER},
    **dict.fromkeys(RECORD_KEY, "string"),
}
# ``batch_no`` is the last logged batch, which is ``pending`` until it is staged. ``stream_batch`` is the last logged
# micro-batch of the stream. ``ahead`` lists the batches that consumed messages the stream has not reached yet.
_INITIAL_PROGRESS = {
    "session_no": 0,
    "batch_no": -1,
    "pending": False,
    "stream_batch": -1,
    "ahead": [],
}


def dead_letter_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of a consumer's empty and malformed messages, with their original payloads."""
    return BatchTable(
        spark, f"{folder}/undecodable", {**MESSAGE_COLUMNS, "status": "string"}
    )


def quarantine_undecodable(cleaned: DataFrame, batch_no: int, folder: str) -> DataFrame:
    """Write undecodable rows from ``clean_messages`` to the dead-letter table and return the decoded rows."""
    dead_letter_table(cleaned.sparkSession, folder).write(
        cleaned.filter(~is_decoded()), batch_no
    )
    return cleaned.filter(is_decoded())


@dataclass(frozen=True)
class StagingConsumer:
    """Upserts a topic's messages into the staging store exactly once, in sessions with an optional message limit.

    Each batch logs its messages before staging them, and a session first recovers any batch left pending by a crash.
    Records store their message's arrival key, so an older message never overwrites a newer one, regardless of batch
    order. ``metadata`` is stored with each batch's counters.
    """

    topic: Topic
    store: KeywordStore
    folder: str
    metadata: Mapping[str, str] | None = None

    def consume(self, limit: int | None = None) -> None:
        """Run one session, staging all available unconsumed messages or only the earliest ``limit``."""
        # A stream cleans and caches its batches in a cloned Spark session. The store's session needs the same JSON
        # settings, or it misses the cached plan and recomputes the cleaned batch on every use.
        set_defaults(self.store.spark, JSON_SETTINGS)
        progress = self._progress()
        if progress["pending"]:
            pending = self.consumed().filter(col("batch_no") == progress["batch_no"])
            self._stage(
                materialize(clean_messages(self._fetch(pending))), progress["batch_no"]
            )
        self._ledger.update(session_no=progress["session_no"] + 1)
        if limit is None:
            process_available_batches(
                deduplicate_messages(self.topic.read_stream()),
                self.folder,
                self._take_from_stream,
            )
            self._ledger.update(ahead=[])
        else:
            # Sort and limit without payloads, then fetch them only for the selected ids.
            unread = (
                self.topic.read()
                .select(*MESSAGE_ORDER)
                .distinct()
                .join(self.consumed(), MESSAGE_ID, "left_anti")
            )
            earliest = materialize(unread.orderBy(*MESSAGE_ORDER).limit(limit))
            self._take(
                self._fetch(earliest),
                ahead=[*progress["ahead"], progress["batch_no"] + 1],
            )

    def consumed(self) -> DataFrame:
        """Return all consumed messages with their ``session_no``, ``batch_no`` and, if valid, record key."""
        return self._log.read().filter(col("batch_no") <= self._progress()["batch_no"])

    def last_session(self) -> DataFrame:
        """Return the last session's messages, numbered in arrival order, with a ``staged`` flag."""
        messages = self.consumed().filter(
            col("session_no") == self._progress()["session_no"]
        )
        numbered = with_group_row_number(
            materialize(sort_with_position(messages, *MESSAGE_ORDER)),
            "session_no",
            "message_no",
        )
        is_staged = col("job_id").isNotNull().alias("staged")
        return numbered.select(
            col("message_no").cast("int"), *MESSAGE_ID, "job_id", is_staged
        )

    def outcomes(self) -> DataFrame:
        """Return each consumed message's session, ``outcome`` and whether it is its record's latest (``is_current``).

        The outcome is "dropped" if invalid, "appended" for this consumer's first message of a key, else "updated".
        """
        messages = self.consumed().withColumn(
            "turn", struct("session_no", message_arrival_key())
        )
        first_per_key = messages.groupBy(*RECORD_KEY).agg(
            F.min("turn").alias("first_turn")
        )
        keys = materialize(
            first_per_key.join(
                self.store.read().select(*RECORD_KEY, "last_arrival"), list(RECORD_KEY)
            )
        )
        outcome = when(col("job_id").isNull(), "dropped").when(
            col("turn") == col("first_turn"), "appended"
        )
        return join_lookup(
            messages, keys, RECORD_KEY, spread_by="message_offset", how="left"
        ).select(
            *MESSAGE_ID,
            "session_no",
            outcome.otherwise("updated").alias("outcome"),
            col("turn.arrival").eqNullSafe(col("last_arrival")).alias("is_current"),
        )

    def _take_from_stream(self, messages: DataFrame, stream_batch: int) -> None:
        progress = self._progress()
        # Spark updates its deduplication state only for rows that are read, so always read the whole batch.
        if stream_batch <= progress["stream_batch"]:
            messages.count()
        elif progress["ahead"]:
            already_consumed = self.consumed().filter(
                col("batch_no").isin(progress["ahead"])
            )
            self._take(
                messages.join(already_consumed, MESSAGE_ID, "left_anti"),
                stream_batch=stream_batch,
            )
        else:
            self._take(messages, stream_batch=stream_batch)

    def _take(self, messages: DataFrame, **progress_updates: object) -> None:
        progress = self._progress()
        batch_no = progress["batch_no"] + 1
        with cached(clean_messages(messages)) as cleaned:
            key = {
                "keyword_slug": keyword_slug(col("keyword")),
                "job_id": default_if_empty(col("job_id"), None),
            }
            self._log.write(
                cleaned.withColumns({"session_no": lit(progress["session_no"]), **key}),
                batch_no,
            )
            self._ledger.update(batch_no=batch_no, pending=True, **progress_updates)
            self._stage(cleaned, batch_no)

    def _stage(self, cleaned: DataFrame, batch_no: int) -> None:
        # The folder hash distinguishes batches from different consumers that write to the same store.
        batch_id = f"consumer-{zlib.crc32(self.folder.encode()):08x}-{batch_no}"
        run_concurrently(
            self.store.spark,
            lambda: quarantine_undecodable(cleaned, batch_no, self.folder),
            lambda: self.store.upsert(
                cleaned.filter(is_decoded()), batch_id, metadata=self.metadata
            ),
        )
        self._ledger.update(pending=False)

    def _fetch(self, ids: DataFrame) -> DataFrame:
        return deduplicate_messages(
            bloom_semi_join(self.topic.read(), ids.select(*MESSAGE_ID))
        )

    def _progress(self) -> dict:
        return _INITIAL_PROGRESS | self._ledger.latest()

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.store.spark, f"{self.folder}/ledger")

    @property
    def _log(self) -> BatchTable:
        return BatchTable(self.store.spark, f"{self.folder}/consumed", _LOG_COLUMNS)


def count_applied_messages(store: KeywordStore) -> DataFrame:
    """Count the messages ``applied`` to each staged job so far. Later batches do not change the result.

    The result reads the currently active versions, so use it before deleting files listed by a later ``compact``.
    """
    return store.read().select(*RECORD_KEY, merged_observation_count().alias("applied"))


def reconcile_restart(store: KeywordStore, counts_at_stop: DataFrame) -> DataFrame:
    """Return each staged job's message counts before and after a restart, and its last partition and offset.

    ``counts_at_stop`` is the result of ``count_applied_messages`` from when the consumer stopped.
    """
    prior_count = coalesce("applied", lit(0))
    session_counts = [
        prior_count.alias("first_session"),
        (merged_observation_count() - prior_count).alias("second_session"),
    ]
    records = store.read().join(counts_at_stop, list(RECORD_KEY), "left")
    return records.select(
        *RECORD_KEY, *session_counts, *extract_partition_and_offset(col("last_arrival"))
    )


def clean_to_batches(topic: Topic, folder: str) -> DataFrame:
    """Append the cleaned messages to ``cleaned/batch_no=<n>`` and return the full table.

    ``manifest`` has one row per batch with its row count and write timestamp.
    """
    id_columns = {name: MESSAGE_COLUMNS[name] for name in MESSAGE_ID}
    batches = BatchTable(
        topic.spark, f"{folder}/cleaned", {**id_columns, **STAGED_POSTING}
    )
    manifest = BatchTable(
        topic.spark,
        f"{folder}/manifest",
        {"job_count": "bigint", "written_at": "timestamp"},
    )

    def write_batch(messages: DataFrame, batch_no: int) -> None:
        written = batches.write(clean_messages(messages).filter(is_decoded()), batch_no)
        entry = written.agg(
            count("*").alias("job_count"), current_timestamp().alias("written_at")
        )
        manifest.write(entry, batch_no)

    process_available_batches(
        deduplicate_messages(topic.read_stream()), folder, write_batch
    )
    return batches.read().select(*MESSAGE_ID, "batch_no", *STAGED_POSTING)
