"""Join the fact and bridge tables to their dimensions, handling skew on company, city or skill."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from jobmart.operators.joins import join_lookup, join_lookups
from jobmart.schemas import BRIDGE, FACT, SKILL, Dimension
from jobmart.sizing import spread
from jobmart.sources.warehouse import Warehouse


def join_dimensions(
    warehouse: Warehouse,
    attributes: Mapping[Dimension, Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Join the given dimension attributes to the facts. The join type ``how`` controls whether unmatched facts are kept."""
    lookups = []
    for dimension, columns in attributes.items():
        members = warehouse.table(dimension.table).select(
            col(dimension.id).alias(dimension.foreign_key), *columns
        )
        lookups.append((members, [dimension.foreign_key]))
    return join_lookups(warehouse.table(FACT), lookups, "posting_id", how)


def get_named_skill_links(warehouse: Warehouse) -> DataFrame:
    """Return ``(posting_id, skill_name)`` for the bridge rows with a match in the skill dimension."""
    skill_names = warehouse.table(SKILL.table).select(SKILL.id, "skill_name")
    return join_lookup(
        _read_bridge(warehouse), skill_names, [SKILL.id], "posting_id"
    ).select("posting_id", "skill_name")


def collect_skill_sets(warehouse: Warehouse) -> DataFrame:
    """Return ``(posting_id, skill_ids)`` for every posting in the bridge table."""
    return (
        _read_bridge(warehouse)
        .groupBy("posting_id")
        .agg(collect_set(SKILL.id).alias("skill_ids"))
    )


def _read_bridge(warehouse: Warehouse) -> DataFrame:
    # Repartition because bridge rows compress so well that a single task would otherwise process a million of them.
    return spread(warehouse.table(BRIDGE), "posting_id")
