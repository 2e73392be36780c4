"""Purge expired postings from the warehouse."""

import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql.functions import col, lit

from jobmart.plans.dimensions import define_views
from jobmart.plans.loading import recover_latest_load
from jobmart.schemas import BRIDGE, FACT
from jobmart.session import run_concurrently
from jobmart.sources.warehouse import PARTITIONED_TABLES, Warehouse, get_partition_date


def purge_old_postings(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """Remove fact rows loaded before ``cutoff``, along with their skill bridge rows.

    Fully expired daily partitions are dropped without a scan; newer partitions and dimensions are untouched. Only the
    cutoff day's partition and multi-day partitions are rewritten, and only if any contains expired rows. The fact and
    bridge tables are updated atomically, so an interrupted purge is safe to retry. Returns the directories whose files
    can then be deleted.
    """
    if cutoff.tzinfo is None:
        raise ValueError("The cut-off needs a time zone.")
    recover_latest_load(warehouse)
    partitions = warehouse.parts()
    cutoff_date = cutoff.astimezone(timezone.utc).date().isoformat()
    overlapping = [
        part for part in partitions if get_partition_date(part) in (None, cutoff_date)
    ]
    newer = [
        part
        for part in partitions
        if part not in overlapping and get_partition_date(part) > cutoff_date
    ]

    facts = warehouse.table(FACT, overlapping)
    is_expired = col("loaded_at") < lit(cutoff.isoformat()).cast("timestamp")
    if not facts.filter(is_expired).isEmpty():
        retained = {
            FACT: facts.filter(col("loaded_at").isNull() | ~is_expired),
            BRIDGE: warehouse.table(BRIDGE, overlapping).join(
                facts.filter(is_expired), "posting_id", "left_anti"
            ),
        }
        overlapping = [f"kept-{uuid.uuid4().hex}"]
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse.append, *table, *overlapping)
                for table in retained.items()
            ],
        )
    warehouse.set_parts(overlapping + newer)
    define_views(warehouse)
    return [
        warehouse.path(table, part)
        for part in partitions
        if part not in overlapping + newer
        for table in PARTITIONED_TABLES
    ]
