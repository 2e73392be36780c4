"""Group hash buckets into bounded-size tiles for candidate verification, without enumerating pairs.

Similar rows share many buckets. To avoid shuffling their content once per bucket, all buckets with the same minimum
id, the *pivot*, are merged into a *neighbourhood*. Rows that share a bucket also share a neighbourhood. Large
neighbourhoods are split into *blocks*, and a *tile* is a block or pair of blocks compared in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.sources.scratch import materialize

TILE_KEY_COLUMNS = ("pivot", "low_block", "high_block")


def assign_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Replace ``bucket`` and ``home`` with ``pivot``, returning one row per ``id`` and neighbourhood.

    ``home`` is false for a row that only probes the bucket. A bucket is kept if it has multiple ids and at least one
    ``home`` row. ``entries`` is scanned twice.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("pivot"),
        F.max("id").alias("last"),
        bool_or("home").alias("home"),
    )
    shared_buckets = materialize(
        buckets.filter(col("home") & (col("pivot") < col("last"))).select(
            "bucket", "pivot"
        )
    )
    candidates = materialize(
        KeyBloomFilter(shared_buckets.select("bucket")).hits(
            entries.drop("home"), "bucket"
        )
    )
    return materialize(
        join_lookup(candidates, shared_buckets, ["bucket"], spread_by="id")
        .drop("bucket")
        .distinct()
    )


def assign_block(num_blocks: Column) -> Column:
    """Hash a member to one of the ``num_blocks`` blocks in its neighbourhood."""
    return pmod(xxhash64("pivot", "id"), num_blocks)


def build_cross_group_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate members (``pivot``, ``id``, ``group``, ``load``) to tiles, adding ``block`` and ``TILE_KEY_COLUMNS``.

    Members of the same ``group`` do not need to be compared. Every other pair in a neighbourhood has exactly one tile
    made up of their blocks. The largest group gets dedicated blocks that are never paired with each other, so the cost
    of a very large group with only a few other members is linear in its size.
    """
    group_loads = members.groupBy("pivot", "group").agg(F.sum("load").alias("load"))
    totals = group_loads.groupBy("pivot").agg(
        F.sum("load").alias("total"),
        F.max(struct("load", "group")).alias("largest"),
        count("*").alias("groups"),
    )
    isolated_group = when(col("total") > block_load, col("largest"))
    isolated_load = coalesce(isolated_group["load"], lit(0))
    layouts = totals.filter(col("groups") > 1).select(
        "pivot",
        isolated_group["group"].alias("inner_group"),
        ceil(isolated_load / block_load).alias("inner"),
        ceil((col("total") - isolated_load) / block_load).alias("outer"),
    )

    num_isolated_blocks = col("inner")
    num_shared_blocks = col("outer")
    is_isolated = col("group") == col("inner_group")
    tile_members = join_lookup(
        members, materialize(layouts), ["pivot"], spread_by="id"
    ).select(
        *members.columns,
        when(is_isolated, num_shared_blocks + assign_block(num_isolated_blocks))
        .otherwise(assign_block(num_shared_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_isolated, num_shared_blocks).otherwise(
                    num_shared_blocks + num_isolated_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    block_pair_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return tile_members.withColumns(block_pair_cols).drop("partner")
