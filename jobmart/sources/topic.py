"""The raw postings topic, backed by Kafka or by a directory of Parquet files.

Both read rows with the ``topic_messages`` schema and publish rows of ``(source_file, job_no, message_key, payload)``.
"""

import logging
import uuid
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, encode, lit, pmod

from jobmart.functions.times import current_timestamp_iso
from jobmart.operators.ordering import sort_with_position
from jobmart.schemas import TABLES, to_ddl
from jobmart.sources import folders
from jobmart.sources.damage import SPARK_EXCEPTIONS
from jobmart.sources.ledger import CommitLog
from jobmart.sources.tables import empty_table, partition_path

MESSAGE_COLUMNS = TABLES["topic_messages"]
MESSAGE_ID = ["topic_partition", "message_offset"]
MESSAGE_ORDER = ["appended_at", *MESSAGE_ID]
SEND_ORDER = ["source_file", "job_no"]

# Producer settings: wait for all replicas, retry without reordering, and send small compressed batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.retry.backoff.ms": "300",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}

_BROKER_UNAVAILABLE_ERRORS = (
    "Failed to find data source: kafka",
    "TimeoutException",
    "No resolvable bootstrap urls",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files at ``path``. Without ``max_files_per_batch``, the backlog is one micro-batch."""

    transport: ClassVar[str] = "folder"

    spark: SparkSession
    path: str
    partitions: int = 12
    max_files_per_batch: int | None = None

    @property
    def name(self) -> str:
        """The base name of the topic directory."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def splits_backlog(self) -> bool:
        """Whether the backlog may span several micro-batches, in which case messages may arrive out of order."""
        return self.max_files_per_batch is not None

    def is_reachable(self) -> bool:
        """Return True, since a directory is always considered writable."""
        return True

    def read(self) -> DataFrame:
        """Read all messages delivered so far, including redeliveries."""
        if not folders.exists(self.spark, self.path):
            return empty_table(self.spark, MESSAGE_COLUMNS)
        return (
            self.spark.read.schema(to_ddl(MESSAGE_COLUMNS))
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        reader = self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
            "recursiveFileLookup", "true"
        )
        if self.splits_backlog:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(folders.to_literal_glob(self.path))

    def publish(self, messages: DataFrame, publication_id: str) -> int:
        """Append messages unless ``publication_id`` already exists, and return the publication's message count.

        Offsets increase within each key. Messages are written to a hidden directory that is renamed only after the
        write completes and the offsets are in the commit log, so readers never see a partial publication.
        """
        output_path = partition_path(self.path, "publication", publication_id)
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        if not folders.exists(self.spark, output_path):
            commit_log = CommitLog(self.spark, f"{self.path}/_ledger")
            observation = Observation()
            last_offset = commit_log.latest().get("last_offset")
            if last_offset is None:
                last_offset = (
                    self.read()
                    .agg(coalesce(F.max("message_offset"), lit(-1)))
                    .first()[0]
                )
            metadata_columns = {
                "topic_partition": pmod(F.hash(_routing_key()), lit(self.partitions)),
                "message_offset": last_offset + 1 + col("place"),
                "appended_at": current_timestamp_iso().cast("timestamp"),
            }
            records = (
                sort_with_position(messages, *SEND_ORDER)
                .withColumns(metadata_columns)
                .select(*MESSAGE_COLUMNS)
            )
            metrics = count("*").alias("sent"), coalesce(
                F.max("message_offset"), lit(last_offset)
            ).alias("last")
            records.observe(observation, *metrics).write.parquet(
                temp_path, compression="gzip"
            )
            folders.write_text(
                self.spark, f"{temp_path}/_SENT", str(observation.get["sent"])
            )
            commit_log.update(last_offset=observation.get["last"])
            folders.rename(self.spark, temp_path, output_path)
        return int(folders.read_text(self.spark, f"{output_path}/_SENT"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session."""

    transport: ClassVar[str] = "kafka"

    spark: SparkSession
    servers: str
    name: str = "raw_jobs"
    max_messages_per_batch: int | None = None

    @property
    def splits_backlog(self) -> bool:
        """Whether the backlog may span several micro-batches, in which case messages may arrive out of order."""
        return self.max_messages_per_batch is not None

    def is_reachable(self, timeout_ms: int = 5000) -> bool:
        """Return whether the connector is installed and a broker responds. Other errors, e.g. bad config, propagate."""
        timeouts = {
            "kafka.default.api.timeout.ms": timeout_ms,
            "kafka.request.timeout.ms": timeout_ms,
        }
        try:
            self.spark.read.format("kafka").options(
                **self._source_options, **timeouts
            ).load().isEmpty()
        except SPARK_EXCEPTIONS as exc:
            if not any(pattern in str(exc) for pattern in _BROKER_UNAVAILABLE_ERRORS):
                raise
            logger.warning(
                "No broker at %s: %s", self.servers, str(exc).partition("\n")[0]
            )
            return False
        return True

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._source_options).load()
        )

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(**self._source_options)
        if self.splits_backlog:
            reader = reader.option("maxOffsetsPerTrigger", self.max_messages_per_batch)
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame, publication_id: str) -> int:
        """Publish messages at least once and return the count. Consumers' merges handle duplicates from retries."""
        client_options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.client.id": f"jobmart-{publication_id}",
        }
        observation = Observation()
        records = to_kafka_records(messages).observe(
            observation, count("*").alias("sent")
        )
        records.write.format("kafka").options(
            topic=self.name, **client_options, **PRODUCER_OPTIONS
        ).save()
        return observation.get["sent"]

    @property
    def _source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        col("offset").alias("message_offset"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Kafka preserves order only per producer, so each key goes to one task."""
    ordered = messages.repartition(_routing_key()).sortWithinPartitions(*SEND_ORDER)
    return ordered.select(
        encode("message_key", "UTF-8").alias("key"),
        encode("payload", "UTF-8").alias("value"),
    )


def _routing_key() -> Column:
    return coalesce("message_key", concat_ws("#", *SEND_ORDER))
