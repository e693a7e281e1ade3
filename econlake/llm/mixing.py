"""Mix sources to target weights according to a curriculum.

Training time is normalized to the range 0 to 1. A source's *schedule* lists its weight at evenly
spaced times, with linear interpolation in between. The schedule's integral sets the source's share
of all words, and the integral up to a given time sets how many of those should be consumed by then.
Each source's documents are shuffled with a seed, and each document is positioned at the time when
that cumulative word count reaches it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    asc_nulls_last,
    col,
    count,
    count_if,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_mod,
    when,
    xxhash64,
)

from econlake.llm.frames import pack_rows, unpack_rows
from econlake.llm.prefix_sums import range_partition_rows, add_offsets
from econlake.llm.text import let, split_words
from econlake.operators.joins import null_safe_join
from econlake.session import materialize


def build_ramped_schedules(
    docs: DataFrame, mean_weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build schedules (`source`, `weights`) where all sources start equal and higher-weighted ones ramp up linearly.

    `mean_weights` are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = range_partition_rows(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    mean_weight = lit([float(weight) for weight in mean_weights])[
        col("offset") % len(mean_weights)
    ]
    start_weight = lit(float(min(mean_weights)))
    return add_offsets(sources, lit(1)).select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each row of (`doc_id`, `source`, `text`) is sampled for training.

    Adds `size` (word count), `source_size`, the source's `target`, `positions` (one training time
    per use) and `taken` (size times number of uses). The budget, `budget_share` of all words, is
    split among sources in proportion to the integrals of their `schedules`. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed to the other sources.

    A source's shuffled documents are sampled over repeated epochs while whole documents fit within
    its target. Sampling then continues, skipping documents longer than the remaining gap. Finally,
    the best fit for the remainder (the earliest on ties) is added if it brings the total closer to
    the target. A source therefore misses its target by at most half a document. The result depends
    only on the rows and the seed.

    Null is a valid source and id. Texts without words and sources without a schedule are never
    sampled. Rows with the same id, source and text are treated as one document and share its
    positions. Texts are never truncated, regardless of length. Empty input gives empty output, and
    output columns overwrite input columns of the same name.
    """
    return unpack_rows(
        _plan_positions(docs, schedules, budget_share, max_epochs, seed),
        *("size", "source_size", "target", "positions"),
        taken=col("size") * size("positions"),
    )


def build_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the training sequence: each row, unchanged, once per position from `assign_positions`, sorted by position."""
    positioned = _plan_positions(docs, schedules, budget_share, max_epochs, seed)
    return unpack_rows(
        positioned.select("row", "key", explode("positions").alias("position")).orderBy(
            "position", "key"
        )
    )


def _plan_positions(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return the packed rows with their sampling plan, which is computed on keys and sizes and joined to the texts last."""
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    key = struct(
        "source", xxhash64(lit(seed), "doc_id", "text").alias("draw"), "doc_id"
    )
    doc_sizes = docs.select(
        key.alias("key"), size(split_words("text")).cast("long").alias("size")
    )
    entries = doc_sizes.groupBy("key").agg(
        F.max("size").alias("size"), F.sum("size").alias("turn_size")
    )
    partitioned = range_partition_rows(
        entries.withColumn("source", col("key.source")), "key"
    )
    queue = materialize(add_offsets(partitioned, col("turn_size"), ["source"]), "queue")
    source_sizes = queue.groupBy("source").agg(F.sum("turn_size").alias("source_size"))
    sources = _add_source_targets(
        source_sizes, _integrate_schedules(schedules), budget_share, max_epochs
    )

    length = col("turn_size")
    target = col("target")
    starts = array(
        *(col("offset") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    valid_starts = F.filter(
        starts, lambda start: (start + length <= target) & (length > 0)
    )
    midpoints = transform(valid_starts, lambda start: start + length / 2)
    word_offsets = array_compact(array_append(midpoints, target - col("lead")))
    positions = transform(
        word_offsets, lambda word_offset: _invert_schedule_cdf(word_offset / target)
    )
    plan = null_safe_join(
        queue.join(_select_remainder_rows(queue, sources), "serial", "left"),
        sources,
        ["source"],
        "inner",
    )
    plan = plan.select(
        "key", "size", "source_size", "target", positions.alias("positions")
    )
    return pack_rows(docs, key=key).join(materialize(plan, "mix-plan"), "key")


def _select_remainder_rows(queue: DataFrame, sources: DataFrame) -> DataFrame:
    """Select the queue entries that fill the remaining gap to each source's target.

    Returns each entry's `serial` and its `lead`, the number of words before the target at which it is positioned.
    """
    offset = col("offset")
    length = col("turn_size")
    gap = col("gap")
    fits_in_gap = offset + length <= gap

    def get_remaining(entries: DataFrame) -> DataFrame:
        gaps = entries.groupBy("source").agg(
            (F.max(gap) - F.sum(when(fits_in_gap, length).otherwise(0))).alias("gap")
        )
        return null_safe_join(
            entries.filter(~fits_in_gap).drop("offset", "gap"),
            gaps,
            ["source"],
            "inner",
        )

    last_epoch_gaps = sources.select(
        "source", try_mod("target", "source_size").alias("gap")
    )
    entries = null_safe_join(
        queue.filter(length > 0).drop("key", "size"),
        last_epoch_gaps,
        ["source"],
        "inner",
    )
    eligible_length = when(length <= gap, length).otherwise(0)
    entries = materialize(
        add_offsets(
            materialize(get_remaining(entries), "waiting"), eligible_length, ["source"]
        ),
        "short-first",
    )

    best_fit = min_by("serial", struct(F.abs(length - gap), "serial"))
    final_entries = (
        get_remaining(entries)
        .filter(length < 2 * gap)
        .groupBy("source")
        .agg(best_fit, F.max(gap) / 2)
    )
    return (
        entries.filter(fits_in_gap)
        .select("serial", (gap - offset - length / 2).alias("lead"))
        .union(final_entries.drop("source"))
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule, then add its cumulative `areas` (trapezoidal rule, unit steps) and its mean `weight`."""
    typed_schedules = materialize(
        schedules.select("source", col("weights").cast("array<double>")), "schedules"
    )
    weights = col("weights")
    num_steps = size("weights") - 1
    is_valid = (num_steps > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    checks = typed_schedules.groupBy("source").agg(
        ((count("*") == 1) & (count_if(is_valid) == 1)).alias("is_sound")
    )
    if not checks.filter("NOT is_sound").isEmpty():
        raise ValueError(
            "a source needs one schedule of two or more finite weights, none of them negative"
        )

    def append_area(areas: Column, step: Column) -> Column:
        return array_append(
            areas, areas[step] + (weights[step] + weights[step + 1]) / 2
        )

    integrated = typed_schedules.withColumn(
        "areas",
        aggregate(sequence(lit(0), num_steps - 1), array(lit(0.0)), append_area),
    )
    return integrated.withColumn("weight", element_at("areas", -1) / num_steps)


def _add_source_targets(
    source_sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until uncapped sources absorb the remaining budget."""
    sources = materialize(
        null_safe_join(source_sizes, schedules, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        "sources",
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        totals = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        )
        capped_words, uncapped_weight = totals.first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = next_words_per_weight


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the training time by which `fraction` of a source's target is consumed.

    Finds the schedule step that contains that cumulative area and solves the step's quadratic.
    """
    weights, areas = col("weights"), col("areas")
    target_area = fraction * element_at(areas, -1)
    num_steps = size(weights) - 1

    def solve_for_time(step: Column) -> Column:
        start_weight = weights[step]
        slope = weights[step + 1] - weights[step]
        remaining_area = target_area - areas[step]
        end_weight = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return (step + 2 * remaining_area / (start_weight + end_weight)) / num_steps

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_for_time
    )
