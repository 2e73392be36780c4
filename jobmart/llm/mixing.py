"""Curriculum-based data mixing, where each source's weight varies over the course of training.

A *schedule* lists a source's weight at evenly spaced points from the start of training (0) to the end (1), with linear
interpolation in between. Its integral determines the source's share. Each source's documents are repeated as needed in
a fixed random order, and each copy is positioned where the source's cumulative demand reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from jobmart.operators.joins import join_lookup
from jobmart.operators.ordering import (
    sort_with_position,
    with_group_row_number,
    sum_preceding,
)
from jobmart.sizing import parallelism
from jobmart.sources.scratch import materialize

MAX_REPEATS = 3
_SLICES_PER_TASK = 8


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to sources in code point order, nulls last. Return ``source`` and ``schedule``."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    keyed_sources = materialize(
        sources.select("source", _source_sort_key("source"), lit(0).alias("everyone"))
    )
    numbered_sources = with_group_row_number(
        materialize(sort_with_position(keyed_sources, "name")), "everyone", "source_no"
    )
    schedule_array = array(
        *[lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return numbered_sources.select(
        "source",
        schedule_array[((col("source_no") - 1) % len(schedules)).cast("int")].alias(
            "schedule"
        ),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    key_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each input row as a ``row`` struct with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    A budget of ``share`` times the total size is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight. ``positions`` holds one training
    position per copy of the document, and ``taken`` is the total size of those copies. Documents are never split, so a
    source misses its target by at most half a document.

    A null size counts as 0, and zero-size documents are not selected. A null source is treated like any other, and a
    source without a schedule has zero weight. Rows with a null or duplicate key are planned individually. The plan
    depends on ``seed`` but not on partitioning. Input column names cannot collide with the output columns, and empty
    input produces empty output.
    """
    slice_bits = (parallelism(docs.sparkSession) * _SLICES_PER_TASK).bit_length()
    key_hash = xxhash64(lit(seed), col(key_col))
    hashed_docs = docs.select(
        struct("*").alias("row"),
        _source_sort_key(source_col),
        coalesce(size, lit(0)).cast("bigint").alias("size"),
        key_hash.alias("lot"),
        shiftright(key_hash, 64 - slice_bits).alias("slice"),
    )

    # Compute running totals in slices, so the per-source window sees only one row per slice, even for a large source.
    slice_sizes = materialize(
        hashed_docs.groupBy("name", "slice").agg(F.sum("size").alias("size"))
    )
    source_sizes = slice_sizes.groupBy("name").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(
        source_sizes.join(_integrate_schedules(schedules), "name", "left"),
        share,
        max_repeats,
    )
    slice_start = sum_preceding("size", ["name"], ["slice"]).alias("start")
    slice_offsets = slice_sizes.select("name", "slice", slice_start).join(
        targets, "name"
    )
    doc_offset = col("start") + sum_preceding(
        "size", ["name", "slice"], ["lot", col("row")[key_col], "size", _row_hash()]
    )
    with_midpoint = hashed_docs.join(slice_offsets, ["name", "slice"]).withColumn(
        "middle", doc_offset + col("size") / 2
    )

    midpoints = array(
        *[col("middle") + epoch * col("source_size") for epoch in range(max_repeats)]
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected_midpoints,
        lambda midpoint: _invert_cumulative_demand(midpoint / col("target")),
    )
    selected_size = F.size(selected_midpoints) * col("size")
    return with_midpoint.select(
        "row",
        "size",
        "source_size",
        "target",
        selected_size.alias("taken"),
        positions.alias("positions"),
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per copy, with the original columns, range-sorted by position."""
    copies = plan.select("row", explode("positions").alias("position"))
    return copies.orderBy("position", _row_hash()).select("row.*")


def with_sequence_no(df: DataFrame) -> DataFrame:
    """Add a 0-based ``sequence_no`` to saved ``expand_to_training_order`` output to preserve its order downstream.

    Rows that are not read directly from files have no stored order and get a null ``sequence_no``.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("sequence_no", lit(None).cast("bigint"))
    indexed_rows = df.select(
        struct("*"), metadata["file_path"], metadata["row_index"]
    ).toDF("row", "file", "no")
    file_counts = indexed_rows.groupBy("file").count()
    file_offsets = materialize(
        file_counts.select(
            "file", sum_preceding("count", [], _file_sort_keys("file")).alias("start")
        )
    )
    numbered_row = col("row").withField("sequence_no", col("start") + col("no"))
    return (
        join_lookup(indexed_rows, file_offsets, ["file"], spread_by="no")
        .select(numbered_row.alias("row"))
        .select("row.*")
    )


def _file_sort_keys(path_col: str) -> list[Column]:
    """Return keys that sort files by task, then write order. Names alone missort once a number exceeds its padding."""
    task_id = regexp_extract(path_col, r"/part-([0-9]+)[^/]*$", 1).try_cast("bigint")
    return [task_id, when(task_id.isNotNull(), length(path_col)), col(path_col)]


def _source_sort_key(source_col: str) -> Column:
    """Return a non-null key that preserves the sort order of the source, with nulls last."""
    return coalesce(concat(lit("+"), col(source_col).cast("string")), lit("~")).alias(
        "name"
    )


def _row_hash() -> Column:
    """Hash the row as a final tiebreaker. Casting to string supports column types that Spark cannot compare."""
    return xxhash64(col("row").cast("string"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's mean ``weight`` and cumulative ``areas``, using the trapezoidal rule with unit steps."""
    schedule = col("schedule").cast("array<double>")
    points = when(F.size(schedule) == 1, concat(schedule, schedule)).otherwise(schedule)
    source_weights = schedules.select(
        _source_sort_key("source"), points.alias("weights")
    )
    weights = col("weights")
    num_steps = F.size("weights") - 1
    areas = aggregate(
        sequence(lit(1), num_steps),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, step: array_append(
            acc, acc[step - 1] + (weights[step - 1] + weights[step]) / 2
        ),
    )
    return (
        source_weights.filter(num_steps > 0)
        .withColumn("areas", areas)
        .withColumn("weight", col("areas")[num_steps] / num_steps)
    )


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: scale all weights by a common factor until no more sources reach their cap."""
    sources = materialize(sources.fillna(0.0, "weight"))
    cap = max_repeats * col("source_size")
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = col("weight") * scale >= cap
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        num_capped, next_scale = sources.agg(
            count_if(is_capped), try_divide(remaining_budget, uncapped_weight)
        ).first()
        if num_capped == prev_num_capped or next_scale is None:
            return sources.withColumn(
                "target", least(col("weight") * scale, cap.cast("double"))
            )
        scale = max(scale, next_scale)
        prev_num_capped = num_capped


def _invert_cumulative_demand(demand_fraction: Column) -> Column:
    """Return the position where cumulative demand, which is piecewise quadratic, reaches this fraction of its total."""
    weights = col("weights")
    areas = col("areas")
    num_steps = F.size("weights") - 1
    target_area = demand_fraction * areas[num_steps]
    step = (
        least(F.size(F.filter(areas, lambda area: area <= target_area)), num_steps) - 1
    )
    remaining_area = target_area - areas[step]
    start_weight = weights[step]
    slope = weights[step + 1] - weights[step]
    sqrt_discriminant = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        step
        + coalesce(
            try_divide(2 * remaining_area, start_weight + sqrt_discriminant), lit(0.0)
        )
    ) / num_steps
