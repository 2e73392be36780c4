"""Co-occurrence counts for items such as the skills of a posting or the keywords of a job.

No self-joins are used. Each owner's items are collected into a sorted basket, identical baskets are collapsed into one
weighted row, and combinations feed directly into a partial aggregate, so only their counts are shuffled. Basket size
is bounded by the number of distinct items, regardless of duplicate input rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from jobmart.operators.joins import join_lookup
from jobmart.sizing import spread
from jobmart.sources.scratch import discard, materialize, materialize_and_count

# To distribute the work, large baskets are split into rows that each pair this many items with all subsequent items.
_HEADS_PER_ROW = 64


def to_baskets(df: DataFrame, owner: str, item: str) -> DataFrame:
    """Return one row per owner with a sorted array of its distinct ``items``."""
    return df.groupBy(owner).agg(sort_array(collect_set(item)).alias("items"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each item, returning ``(item, owners)``."""
    return (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("owners"))
    )


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, owners, owners_a, owners_b)`` for each co-occurring pair, with ``item_a < item_b``."""
    starts = sequence(lit(0), F.size("items") - 2, lit(_HEADS_PER_ROW))
    item_counts = count_items(baskets)
    return (
        baskets.filter(F.size("items") > 1)
        .withColumn("start", explode(starts))
        .groupBy(_slice_items_from(col("start")).alias("items"))
        .agg(count("*").alias("weight"))
        .select(
            "items",
            "weight",
            posexplode(F.slice("items", 1, _HEADS_PER_ROW)).alias("index", "item_a"),
        )
        .select(
            "item_a",
            explode(_slice_items_from(col("index") + 1)).alias("item_b"),
            "weight",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("owners"))
        .join(item_counts.toDF("item_a", "owners_a"), "item_a")
        .join(item_counts.toDF("item_b", "owners_b"), "item_b")
        .select("item_a", "item_b", "owners", "owners_a", "owners_b")
    )


def find_frequent_itemsets(
    df: DataFrame, owner: str, item: str, min_owners: int, max_size: int
) -> DataFrame:
    """Return ``(itemset, owners)`` for itemsets of size 2 to ``max_size`` with support of at least ``min_owners``.

    Only frequent itemsets are extended, one item at a time in ascending frequency order, so the most frequent items
    never start a search. MLlib's FP-growth has no size limit and would list every subset of a large recurring basket.
    """
    frequent_items = materialize(
        df.groupBy(item).count().filter(col("count") >= min_owners)
    )
    items_by_frequency = sort_array(collect_set(struct("count", item)))[item]
    baskets = (
        join_lookup(df, frequent_items, [item], spread_by=owner)
        .groupBy(owner)
        .agg(items_by_frequency.alias("items"))
    )
    # Baskets explode into many candidates, so use more partitions than Spark would choose from their size in bytes.
    weighted = spread(
        materialize(baskets.groupBy("items").agg(count("*").alias("weight"))), "items"
    )

    candidates = _extend_itemsets(
        weighted.withColumn("itemset", F.slice("items", 1, 0))
    )
    levels = []
    for size in range(2, max_size + 1):
        extended = _extend_itemsets(
            spread(candidates, "items") if levels else candidates
        )
        support_counts = extended.groupBy("itemset").agg(
            F.sum("weight").alias("owners")
        )
        frequent, num_frequent = materialize_and_count(
            support_counts.filter(col("owners") >= min_owners)
        )
        levels.append(frequent)
        if not num_frequent or size == max_size:
            break
        next_candidates = join_lookup(
            extended.filter(F.size("items") > 0),
            frequent.select("itemset"),
            ["itemset"],
            "items",
        )
        previous_candidates = candidates
        candidates = materialize(next_candidates)
        discard(previous_candidates)
    return reduce(DataFrame.union, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    return candidates.select("*", posexplode("items").alias("index", "item")).select(
        array_append("itemset", col("item")).alias("itemset"),
        _slice_items_from(col("index") + 1).alias("items"),
        "weight",
    )


def _slice_items_from(index: Column) -> Column:
    return F.slice("items", index + 1, F.size("items") - index)
