"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, a cumulative sum of expected copy counts, shifted by one random offset, assigns each document an
interval. A document is sampled once for every integer in its interval. Documents are ordered by size, so the sampled
word count differs from the source's target by less than its largest document, regardless of the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.rows import (
    KEY,
    with_row_key,
    distinct_with_row_key,
    with_computed_columns,
)
from tallyhouse.llm.tables import read_table, working_space
from tallyhouse.llm.words import WordIndex
from tallyhouse.operators.frames import from_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_number, build_ordered_groups
from tallyhouse.sources.storage import materialize

WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 42
MIN_BLOCK_ROWS = 100
# Expected copies are summed as exact decimals, so interval boundaries do not depend on summation order.
_DIGITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each input row.

    Sizes are in words. ``budget`` times the total word count is allocated to sources according to ``weights``: either
    a mapping from source to weight (zero if omitted), or a list assigned round-robin to sources in code point order,
    nulls last. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight.

    Null is treated as a regular source, and null text has size zero. Sources with no words are not sampled.
    Duplicate rows and ids are sampled individually. The result is deterministic for the same rows and ``seed``,
    regardless of partitioning. Other columns are used only as tie-breakers.
    """
    return _build_mix_plan(documents, weights, budget, max_epochs, seed).drop(*KEY)


def mix_sources(
    documents: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Apply the sampling plan from :func:`plan_mix`, returning each row unchanged once per sampled copy."""
    plan = _build_mix_plan(documents, weights, budget, max_epochs, seed)
    sampled_keys = plan.select(*KEY, F.explode(F.array_repeat(F.lit(0), "copies")))
    return distinct_with_row_key(documents).join(sampled_keys, KEY).select("row.*")


def _build_mix_plan(
    documents: DataFrame, weights: Weights, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "there must be a weight, and weights, budget and epochs cannot be negative"
        )

    texts = with_row_key(documents).select(*KEY, "row.doc_id", "row.source", "row.text")
    with working_space(documents.sparkSession) as scratch:
        doc_sizes = materialize(
            with_computed_columns(texts, _count_words, "size bigint", "text").drop(
                "text"
            ),
            scratch,
        )
        sources = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), scratch
        )
        targets = _allocate_budget(
            materialize(_add_source_weights(sources, weights, scratch), scratch),
            budget,
            max_epochs,
            scratch,
        )
        # Wrap the join key in a struct to make the join null-safe.
        stratum = F.struct("source").alias("stratum")
        targets = materialize(targets.select(stratum, "source_size", "target"), scratch)

        expected_copies = F.coalesce(
            F.try_divide("target", "source_size"), F.lit(0)
        ).cast(f"decimal(18,{_DIGITS})")
        docs_with_targets = lookup_join(
            doc_sizes.select("*", stratum), targets, ["stratum"]
        ).withColumn("expected", expected_copies)
        groups = build_ordered_groups(
            materialize(docs_with_targets, scratch),
            ["stratum"],
            ["size", "tag"],
            MIN_BLOCK_ROWS,
            scratch,
        )
        cumulative_df = groups.preceding(sums={"before": F.col("expected")}).rows

        offset = F.pmod(
            F.xxhash64(F.lit(seed), "source"), F.lit(10**_DIGITS)
        ) * F.expr(f"1E-{_DIGITS}BD")
        start = F.col("before") + offset
        copies = (
            (F.floor(start + F.col("expected")) - F.floor(start))
            .cast("int")
            .alias("copies")
        )
        return materialize(
            cumulative_df.select(
                *KEY, "doc_id", "source", "size", "source_size", "target", copies
            )
        )


def _count_words(texts: list[bytes]) -> dict:
    return {"size": WordIndex(texts).counts}


def _add_source_weights(
    sources: DataFrame, weights: Weights, scratch: str
) -> DataFrame:
    """Add each source's ``weight``."""
    if isinstance(weights, Mapping):
        weights_df = from_rows(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return (
            sources.join(weights_df, F.col("source").eqNullSafe(F.col("name")), "left")
            .drop("name")
            .fillna(0, "weight")
        )
    ranked = with_row_number(
        sources.withColumn("is_null", F.isnull("source")),
        ["is_null", "source"],
        "rank",
        scratch,
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: int, scratch: str
) -> DataFrame:
    """Add ``target`` by water-filling: each source gets a common scale factor times its weight, up to its cap.

    Sources saturate in order of cap / weight. Assuming that all preceding sources are saturated gives each source a
    candidate scale factor that is never too high and is exact for the first unsaturated source, so the maximum
    candidate is used.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight").cast("decimal(28,15)")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    weighted = sources.filter(weight > 0).withColumn("full_at", cap / F.col("weight"))
    ordered_sources = build_ordered_groups(
        weighted, [], ["full_at", "source"], parent=scratch
    )
    prefix_sums = ordered_sources.preceding(sums={"caps": cap, "weights": weight})
    candidate_scales = (budget * (total_words or 0) - F.col("caps")) / (
        F.lit(total_weight) - F.col("weights")
    ).cast("double")
    (scale,) = prefix_sums.rows.agg(F.max(candidate_scales)).first()
    return sources.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * (scale or 0.0))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
