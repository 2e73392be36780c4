"""Load the warehouse directly from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from jobmart.operators.key_filter import bloom_semi_join
from jobmart.operators.messages import clean_messages, deduplicate_messages
from jobmart.operators.star_rows import LoadRules, is_rejected, with_validation_errors
from jobmart.plans.dimensions import init_warehouse
from jobmart.plans.loading import complete_load, prepare_load
from jobmart.sources import folders
from jobmart.sources.ledger import CommitLog
from jobmart.sources.scratch import cached, materialize
from jobmart.sources.tables import overwrite_table
from jobmart.sources.topic import MESSAGE_ID, Topic
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.batches import process_available_batches
from jobmart.streaming.consumer import quarantine_undecodable


def load_facts(
    topic: Topic, warehouse: Warehouse, folder: str, rules: LoadRules | None = None
) -> None:
    """Insert a fact row for the first valid message of each new job, in micro-batches, then stop.

    The fact table is the only state: jobs already in it are skipped, however late or often they are redelivered.
    Undecodable messages go to the dead-letter table in ``folder``; invalid ones are quarantined by their batch's load.
    """
    rules = rules or LoadRules()
    warehouse.create_tables()
    # Compute all maximum ids up front, or the fact table and every dimension would each scan the fact or bridge rows.
    warehouse.note_highest_ids()
    init_warehouse(warehouse, rules)
    # Facts are insert-only, so if a job's messages may span batches, find its first message in a lookahead pass.
    commit_log = CommitLog(topic.spark, f"{folder}/lookahead/ledger")
    first_messages = (
        _read_first_pending_messages(topic, f"{folder}/lookahead", commit_log)
        if topic.splits_backlog
        else None
    )

    def load_batch(deliveries: DataFrame, batch_no: int) -> None:
        with cached(
            with_validation_errors(clean_messages(deduplicate_messages(deliveries)))
        ) as cleaned:
            decoded = quarantine_undecodable(cleaned, batch_no, folder)
            if first_messages is not None:
                matching_first_messages = bloom_semi_join(
                    first_messages, decoded.select("job_id")
                )
                decoded = decoded.unionByName(
                    matching_first_messages.join(decoded, MESSAGE_ID, "left_anti")
                )
            complete_load(prepare_load(warehouse, decoded, f"stream_{batch_no}", rules))

    process_available_batches(topic.read_stream(), folder, load_batch)
    if first_messages is not None:
        commit_log.update(waiting=[])


def _read_first_pending_messages(
    topic: Topic, folder: str, commit_log: CommitLog
) -> DataFrame | None:
    """Return each job's first valid message among those not yet loaded. A separate stream reads only that backlog."""

    def write_first_messages(deliveries: DataFrame, batch_no: int) -> None:
        valid_messages = with_validation_errors(clean_messages(deliveries)).filter(
            ~is_rejected()
        )
        overwrite_table(
            _get_first_message_per_job(valid_messages),
            folders.numbered_partition_path(folder, "batch_no", batch_no),
        )
        commit_log.update(
            waiting=sorted({*commit_log.latest().get("waiting", []), batch_no})
        )

    process_available_batches(topic.read_stream(), folder, write_first_messages)
    paths = [
        folders.numbered_partition_path(folder, "batch_no", batch_no)
        for batch_no in commit_log.latest().get("waiting", [])
    ]
    return (
        materialize(_get_first_message_per_job(topic.spark.read.parquet(*paths)))
        if paths
        else None
    )


def _get_first_message_per_job(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy("job_id")
        .agg(min_by(struct("*"), "arrival").alias("first"))
        .select("first.*")
    )
