"""Source mixing to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those closest in relative
entropy to a uniform rate of 1 have the form ``min(cap, exp(multiplier * size))``, with one
multiplier per source. The multipliers minimise a convex dual, solved by Newton's method with one
aggregation per iteration. Per-source state stays in DataFrames, so any number of sources works.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelwise.llm.rows import repeat_rows, row_key, running_totals, store
from reelwise.llm.text import text_or_empty, word_count

MAX_COPIES = 3

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a sampling plan with one row per document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``rate``, ``copies`` and ``row_key``.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources in
    proportion to their ``weight`` in ``weights``. Each source is capped at ``max_copies`` times
    its own size, and the excess is redistributed to the others, up to their caps. A source's
    sampled size differs from its target by at most half a document.

    Rates deviate further from 1 for long documents than for short ones, which minimises the number
    of documents affected. A ``length_tilt`` below 1 weakens this, and 0 gives one rate per source.

    A null source is treated as its own source, and sources without a positive weight get no
    copies. A text that is null or has no words has size 0 and is sampled once, unless its source's
    target is 0. Duplicate rows and null ids are sampled like any other row, and the result is
    deterministic for the same rows and seed. Other columns are ignored, and empty input produces
    no rows.
    """
    if budget < 0 or max_copies < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "need budget >= 0, max_copies >= 1 and a length_tilt between 0 and 1"
        )
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = store(docs.select(row_key("text", "source"), _source_join_key(), size))
    size_totals = doc_sizes.groupBy("group", "size").agg(F.sum("size").alias("words"))
    size_totals = store(size_totals.withColumn("tilt", _length_weight(length_tilt)))
    sources = _solve_multipliers(
        size_totals,
        _allocate_budget(size_totals, weights, budget, max_copies),
        max_copies,
    )
    joined = doc_sizes.join(sources, "group").withColumn(
        "tilt", _length_weight(length_tilt)
    )
    # Round off floating-point noise, which depends on Spark's summation order.
    rate = F.round(_sampling_rate(max_copies), 9).alias("rate")
    plan = _round_to_copies(
        joined.select(*doc_sizes.columns, "source_size", "target", rate), seed
    )
    output_columns = ["size", "source_size", "target", "rate", "copies", "row_key"]
    return plan.select("row_key.doc_id", "group.source", *output_columns)


def mix_documents(docs: DataFrame, weights: DataFrame, **kwargs) -> DataFrame:
    """Resample documents to the copy counts from ``plan_mix``, preserving all columns."""
    return repeat_rows(
        docs, row_key("text", "source"), plan_mix(docs, weights, **kwargs)
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("group")


def _length_weight(length_tilt: float) -> Column:
    return when(col("size") > 0, F.pow("size", length_tilt)).otherwise(0.0)


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("tilt")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _allocate_budget(
    size_totals: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources exhaust the budget.
    """
    weight = col("weight")
    cap = col("source_size") * max_copies
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(_source_join_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = size_totals.groupBy("group").agg(F.sum("words").alias("source_size"))
    sources = sources.join(source_weights, "group", "left")
    sources = store(
        sources.withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    )
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(weight * level, cap).alias("target")
            return sources.select("group", "source_size", target)
        level = next_level


def _solve_multipliers(
    size_totals: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's multiplier with a safeguarded Newton's method.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    Newton steps are taken on the log of the word count, falling back to bisection when a step
    would leave the current bracket.
    """
    multiplier = col("multiplier")
    target = col("target")
    expected = col("expected")
    log_cap = math.log(max_copies)
    sources = targets.withColumns(
        {
            "multiplier": (target >= col("source_size") * max_copies).cast("int")
            * log_cap,
            "low": least(log(try_divide(target, "source_size")) - 1, lit(0.0)),
            "high": lit(log_cap),
        }
    )
    sampled_words = col("words") * _sampling_rate(max_copies)
    curvature = when(multiplier * col("tilt") <= log_cap, sampled_words * col("tilt"))
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, multiplier).otherwise(col("low"))
    high = when(expected > target, multiplier).otherwise(col("high"))
    step = try_divide(expected * log(try_divide(target, expected)), "curvature")
    next_multiplier = (
        when(converged, multiplier)
        .when((multiplier + step > low) & (multiplier + step < high), multiplier + step)
        .otherwise((low + high) / 2)
    )
    state_columns = sources.columns
    for _ in range(_MAX_NEWTON_STEPS):
        moments = size_totals.join(sources, "group").groupBy(*state_columns)
        moments = moments.agg(
            F.sum(sampled_words).alias("expected"), F.sum(curvature).alias("curvature")
        )
        updates = {
            "multiplier": next_multiplier,
            "low": low,
            "high": high,
            "settled": converged,
        }
        sources = store(moments.withColumns(updates))
        if sources.filter(~col("settled")).count() == 0:
            return sources.select(*targets.columns, "multiplier")
    raise ArithmeticError(
        f"the rates did not settle in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round rates down, then add one copy per document in Pareto order until the target is met.

    With Pareto sampling (Rosén, 1997), a document's probability of getting the extra copy is close
    to the fractional part of its rate.
    """
    size, base_copies = col("size"), floor("rate")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64("row_key", lit(seed)), 12) + 0.5) / 2.0**52
    priority = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
    doc_rates = store(doc_rates.withColumn("priority", priority))
    sort_keys = ["group", asc_nulls_last("priority"), "row_key"]
    cumulative = store(running_totals(doc_rates, sort_keys, before=size)[0])
    cutoff = F.min("before") - F.sum(base_copies * size) + F.round(F.max("target"), 3)
    cutoffs = store(cumulative.groupBy("group").agg(cutoff.alias("cutoff")))
    has_extra_copy = (fraction > 0) & (col("before") + size / 2 < col("cutoff"))
    return cumulative.join(cutoffs, "group").withColumn(
        "copies", base_copies + has_extra_copy.cast("long")
    )
