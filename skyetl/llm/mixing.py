"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 1.4 contributes one guaranteed copy of each document. The remaining
0.4 is sampled without replacement: each document has an inclusion probability, documents are ranked
by their random odds divided by their inclusion odds, and a predetermined number with the smallest
ranks are selected. Targets are in words, so sampling is stratified by document length: within a
stratum, the document count largely determines the word count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyetl.functions import is_true, alias_columns
from skyetl.llm.columns import TempColumnScope
from skyetl.llm.ordering import with_row_numbers
from skyetl.runtime import materialize

# Adds ``weight`` to a DataFrame with one row per ``source`` and its word count, ``source_size``.
WeightingStrategy = Callable[[DataFrame], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"
_STRATUM = ("source", "length_class")
_STRATA_PER_DOUBLING = 2
# Preferences are quantized to integers so that their sums do not depend on row order.
_PREFERENCE_STEPS = 1000


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightingStrategy:
    """Return a strategy that looks up each source in ``weights``, falling back to ``default_weight``."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default_weight)))
    )


def repeating_weights(pattern: Sequence[float]) -> WeightingStrategy:
    """Return a strategy that cycles through ``pattern``, with sources sorted by code point and nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_numbers(sources, [col("source").asc_nulls_last()], "rank")
        weights = lit([float(weight) for weight in pattern])
        return ranked.withColumn(
            "weight", get(weights, (col("rank") % len(pattern)).cast("int"))
        )

    return assign_weights


def prefer_substantial(size: Column) -> Column:
    """Return a preference score that favours longer texts: 0 when empty, 0.5 at 256 words, and approaching 1."""
    return size / (size + 256)


def _group_strata_by_source(doc_stats: DataFrame) -> DataFrame:
    """Aggregate to one row per source with an array of its strata (fewer than 100), longest documents first."""
    strata = doc_stats.groupBy(*_STRATUM).agg(
        *alias_columns(
            docs=count("*"),
            words=F.sum("size"),
            liked_docs=F.sum("liking") / _PREFERENCE_STEPS,
            liked_words=F.sum(col("liking") * col("size")),
        )
    )
    stratum = struct("length_class", "docs", "words", "liked_docs", "liked_words")
    return strata.groupBy("source").agg(
        *alias_columns(
            source_size=F.sum("words"),
            mean_preference=F.sum("liked_words")
            / greatest(F.sum("words"), lit(1))
            / _PREFERENCE_STEPS,
            strata=sort_array(collect_list(stratum), asc=False),
        )
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by allocating the word budget by weight and redistributing any excess over a source's cap."""
    weight = greatest(col("weight"), lit(0.0))
    max_words = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        totals = sources.agg(
            *alias_columns(
                words=F.sum("source_size"),
                settled=F.sum(when(is_capped, max_words).otherwise(0)),
                open_weight=F.sum(when(~is_capped, weight).cast("decimal(38,18)")),
            )
        ).first()
        next_estimate = totals.open_weight and (
            share * totals.words - totals.settled
        ) / float(totals.open_weight)
        if not next_estimate or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_estimate


def _expected_sample_amount(
    plan: Column, amount: Column, weighted_amount: Column
) -> Column:
    """Return the expected sampled portion of ``amount``; for a single document, its inclusion probability.

    The source's sampling fraction is adjusted by preference. The adjustment keeps every probability
    in [0, 1] and leaves the source's expected word count unchanged.
    """
    fraction = plan["fraction"]
    return fraction * (
        amount + (1 - fraction) * (weighted_amount - plan["mean_preference"] * amount)
    )


def _build_sample_plan(targets: DataFrame) -> DataFrame:
    """Compute ``whole`` copies and ``sample_size`` per stratum, carrying rounding error over to shorter documents."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    plan = struct("fraction", "mean_preference")

    def allocate_sample(acc: Column, stratum: Column) -> Column:
        expected_docs = _expected_sample_amount(
            plan, stratum["docs"], stratum["liked_docs"]
        )
        expected_words = _expected_sample_amount(
            plan, stratum["words"], stratum["liked_words"] / _PREFERENCE_STEPS
        )
        target_words = acc["owed"] + expected_words
        target_docs = F.round(
            expected_docs * coalesce(try_divide(target_words, expected_words), lit(1.0))
        )
        sample_size = least(greatest(target_docs, lit(0)), stratum["docs"]).cast("long")
        allocated_words = coalesce(
            try_divide(sample_size * expected_words, expected_docs), lit(0.0)
        )
        return struct(
            *alias_columns(
                owed=target_words - allocated_words,
                sizes=array_append(acc["sizes"], sample_size),
            )
        )

    initial_state = struct(
        *alias_columns(owed=lit(0.0), sizes=array().cast("array<long>"))
    )
    return (
        targets.withColumns({"whole": floor(rate), "fraction": rate - floor(rate)})
        .withColumn(
            "sample_size", aggregate("strata", initial_state, allocate_sample)["sizes"]
        )
        .select(
            *[
                "source",
                "source_size",
                "target",
                "whole",
                "fraction",
                "mean_preference",
            ],
            inline(arrays_zip("strata", "sample_size")),
        )
        .withColumns(
            {"length_class": col("strata.length_class"), "docs": col("strata.docs")}
        )
        .drop("strata")
    )


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(2.0**-53))


def _pareto_rank(
    plan: Column, random_draw: Column, quantized_preference: Column
) -> Column:
    """Return random odds divided by inclusion odds. Documents with the smallest values are sampled."""
    return try_divide(
        _odds(random_draw),
        _odds(
            _expected_sample_amount(
                plan, lit(1), quantized_preference / _PREFERENCE_STEPS
            )
        ),
    )


def _find_sample_boundaries(ranked: DataFrame, order_col: str) -> DataFrame:
    """Per stratum, find the ``order_col`` value of the last sampled document and how many to sample at that value."""
    counts = (
        ranked.filter(col("wanted") > 0).groupBy(*_STRATUM, "wanted", order_col).count()
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM).orderBy(order_col)
    ) - col("count")
    return counts.withColumn("wanted", col("wanted") - preceding_count).filter(
        col("wanted").between(1, col("count"))
    )


def _with_cutoffs(plans: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add ``cutoff``, the rank of the last document in each stratum's sample.

    A stratum of n documents is bucketed by rank into sqrt(n) bins. Only the bin containing the cutoff
    is sorted, so no task processes much more than sqrt(n) rows of the stratum.
    """
    stratum_keys = {name: col(name) for name in _STRATUM}
    scope = TempColumnScope(doc_stats)
    plan = scope.look_up(plans, **stratum_keys)
    rank = scope.keep(_pareto_rank(plan, col("draw"), col("liking")))
    uniform_rank = 1 - 1 / (1 + rank * _odds(plan["fraction"]))
    ranked = scope.finish(
        rank=rank,
        bin=floor(uniform_rank * sqrt(plan["docs"])),
        wanted=plan["sample_size"],
    )

    scope = TempColumnScope(ranked)
    cutoff_bin = scope.look_up(
        materialize(_find_sample_boundaries(ranked, "bin")),
        **stratum_keys,
        bin=col("bin"),
    )
    cutoffs = _find_sample_boundaries(scope.finish(wanted=cutoff_bin["wanted"]), "rank")
    scope = TempColumnScope(plans)
    return scope.finish(cutoff=scope.look_up(cutoffs, **stratum_keys)["rank"])


def mix_sources(
    docs: DataFrame,
    weighting_strategy: WeightingStrategy,
    share: float = 1.0,
    max_copies: int = 2,
    prefer: Callable[[Column], Column] = prefer_substantial,
    seed: int = 0,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) to include in the mix.

    A budget of ``share`` times the total word count is allocated across sources using the weights from
    ``weighting_strategy``, with each source capped at ``max_copies`` times its own word count. ``prefer``
    maps a document's word count, or any of its columns, to a score in [0, 1]; higher scores are more
    likely to be sampled.

    Adds the word counts ``size`` and ``source_size``, the source's ``target``, ``copies``, and ``taken``
    (``copies * size``). The result is deterministic for the same rows and seed. If just a few small
    input columns are needed in the output, list them in ``only`` to avoid a second scan of the texts.

    A null source is treated as its own source, and null or negative weights count as 0. Null and blank
    texts have size 0; a source with only such texts gets no copies. Long texts are never truncated.
    Ids may be null or duplicated. Rows with the same id, text and source tie, so either all or none
    of them are sampled. Empty input produces empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and max_copies must be at least 1."
        )
    scope = TempColumnScope(docs)
    size = scope.keep(coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long"))
    preference = least(greatest(prefer(size), lit(0.0)), lit(1.0))
    quantized_preference = scope.keep(
        F.round(preference * _PREFERENCE_STEPS).cast("long")
    )
    random_draw = scope.keep(
        (shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5) / 2.0**52
    )
    length_class = ceil(_STRATA_PER_DOUBLING * log2(size + 1))
    stratum_keys = {"source": scope.keep(col("source")), "length_class": length_class}

    materialized_scope = scope.stored(only or ())
    scope = scope if only is None else materialized_scope
    doc_stats = materialized_scope.rows.select(
        *alias_columns(
            **stratum_keys, size=size, liking=quantized_preference, draw=random_draw
        )
    )
    sources = materialize(weighting_strategy(_group_strata_by_source(doc_stats)))
    plans = materialize(_build_sample_plan(_with_targets(sources, share, max_copies)))
    plan = scope.look_up(materialize(_with_cutoffs(plans, doc_stats)), **stratum_keys)

    copies = scope.keep(
        plan["whole"]
        + is_true(
            _pareto_rank(plan, random_draw, quantized_preference) <= plan["cutoff"]
        ).cast("long")
    )
    return scope.finish(
        size=size,
        source_size=plan["source_size"],
        target=plan["target"],
        copies=copies,
        taken=copies * size,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_docs = mixed_docs.filter(col("copies") > 0)
    return sampled_docs.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
