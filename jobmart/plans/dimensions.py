"""Initialize the warehouse and load new dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobmart.functions.experience import STANDARD_LABELS
from jobmart.operators.dashboard import VIEWS
from jobmart.operators.joins import join_lookups
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.operators.ordering import with_surrogate_keys
from jobmart.operators.star_rows import (
    DIMENSION_SOURCE_COLUMNS,
    LoadRules,
    column_validation_errors,
    dimension_attributes,
    dimension_natural_keys,
)
from jobmart.schemas import EXPERIENCE, Dimension
from jobmart.sizing import fits_broadcast
from jobmart.sources.scratch import materialize, materialize_and_measure
from jobmart.sources.tables import create_string_df
from jobmart.sources.warehouse import Warehouse


def init_warehouse(warehouse: Warehouse, rules: LoadRules | None = None) -> None:
    """Create missing tables, seed missing standard experience labels if enabled, and define the views."""
    rules = rules or LoadRules()
    warehouse.create_tables()
    if rules.standard_labels:
        add_members(
            warehouse,
            EXPERIENCE,
            create_string_df(warehouse.spark, "label", STANDARD_LABELS),
            rules,
        )
    define_views(warehouse)


def define_views(warehouse: Warehouse) -> None:
    """Register the tables and dashboard views (``vw_...``) in the warehouse's database, if one is configured."""
    if warehouse.database:
        warehouse.register({f"vw_{name}": query for name, query in VIEWS.items()})


def extract_natural_keys(
    staged: DataFrame, dimension: Dimension, rules: LoadRules
) -> DataFrame:
    """Extract a dimension's natural keys from staged rows, excluding values that exceed its size limits."""
    errors = column_validation_errors()
    natural_keys = dimension_natural_keys(rules)
    for source_column in DIMENSION_SOURCE_COLUMNS[dimension]:
        staged = staged.filter(errors[source_column].isNull())
    return staged.select(
        *[natural_keys[name].alias(name) for name in dimension.natural_key]
    )


def add_members(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame, rules: LoadRules
) -> None:
    """Append each distinct natural key in ``members`` that is not yet in the dimension, with a new surrogate key."""
    key_columns = list(dimension.natural_key)
    incoming_keys = members.select(*key_columns).distinct()
    existing_keys = _lookup_existing_members(
        incoming_keys, warehouse, dimension
    ).select(*key_columns, lit(True).alias("is_stored"))
    # An anti join would be pushed below the distinct and would shuffle every duplicate of a hot key.
    new_keys = incoming_keys.join(existing_keys, key_columns, "left").filter(
        col("is_stored").isNull()
    )
    with_ids = with_surrogate_keys(
        new_keys, key_columns, dimension.id, warehouse.highest_id(dimension.table)
    )
    new_members, max_id = materialize_and_measure(with_ids, F.max(dimension.id))
    # Most loads have no new dates or labels, and an empty append would still write a file.
    if max_id is not None:
        warehouse.use_ids(dimension.table, max_id)
        warehouse.append(
            dimension.table,
            new_members.withColumns(dimension_attributes(dimension, rules)),
        )


def with_dimension_keys(
    df: DataFrame, warehouse: Warehouse, *dimensions: Dimension
) -> DataFrame:
    """Add each dimension's foreign key to ``df``, which must contain the natural key columns and ``posting_id``."""
    lookups = []
    for dimension in dimensions:
        key_columns = dimension.natural_key
        members = warehouse.table(dimension.table)
        if not fits_broadcast(members):
            members = materialize(
                _lookup_existing_members(
                    df.select(*key_columns).distinct(), warehouse, dimension
                )
            )
        lookups.append(
            (
                members.groupBy(*key_columns).agg(
                    F.min(dimension.id).alias(dimension.foreign_key)
                ),
                key_columns,
            )
        )
    return join_lookups(df, lookups, spread_by="posting_id")


def _lookup_existing_members(
    keys: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Return a superset of the existing members matching ``keys``. Large dimensions are Bloom-filtered during the scan."""
    existing = warehouse.table(dimension.table)
    return (
        existing
        if fits_broadcast(existing)
        else KeyBloomFilter(keys).hits(existing, *dimension.natural_key)
    )
