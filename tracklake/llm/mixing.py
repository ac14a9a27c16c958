"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's total size and target size determine its sampling rate. A document is emitted ``floor(rate)``
times, plus once more if its seeded hash falls below the fractional part of the rate. Sampling variance can put a
small source far from its target, so each source uses the first of several seeds that is within tolerance (rejective
sampling, Fuller, 2009). Sources are only aggregated by sum, so neither skew nor high source cardinality is a problem.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tracklake.llm.corpus import word_count
from tracklake.operators.ordering import RangePartitions
from tracklake.sources.scratch import ScratchTable, materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling settings for a data mixture.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence assigned
    round-robin to sources in code point order, nulls last. A total of ``budget`` times the corpus size is split
    by weight. Each target is capped at ``max_repeats`` times its source size; the excess is redistributed by weight.

    Each source uses the first of ``attempts`` samples within relative ``tolerance`` of its target, or else the
    closest. Large sources pass on the first attempt; with one attempt, all documents are sampled independently.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    attempts: int = 32
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or self.attempts < 1
            or min(*weights, self.budget, self.max_repeats, self.tolerance) < 0
        ):
            raise ValueError(
                "A mixture needs weights and an attempt, and none of its numbers may be negative."
            )


def mix_sources(
    documents: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with one row per document copy, numbered from 1 in ``copy``.

    An existing ``copy`` column is replaced. See ``allocate_copies`` for ``size`` and edge cases.
    """
    copies = explode_copies(allocate_copies(documents, config, size))
    return copies.select(
        col("document").withField("copy", col("copy")).alias("document")
    ).select("document.*")


def allocate_copies(
    documents: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return each row as ``document``, with ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. A null source is treated
    like any other, and a source of size 0 gets no copies. Duplicate rows are counted separately. Sampling hashes
    ``doc_id`` with the seeds, so it is deterministic across reruns and task retries, and rows with the same
    source and ID share one random draw. Rows with a null ID are distinguished by their size.
    """
    size = coalesce(word_count("text") if size is None else size.cast("bigint"), lit(0))
    sized_df = documents.select(
        struct("*").alias("document"),
        col("source").cast("string"),
        size.alias("size"),
        xxhash64(lit(config.seed), "doc_id", when(isnull("doc_id"), size)).alias(
            "ticket"
        ),
    )
    with ScratchTable(sized_df.drop("document")) as doc_sizes:
        sources = doc_sizes.frame.groupBy(col("source").alias("name")).agg(
            F.sum("size").alias("source_size")
        )
        targets = _with_target_sizes(
            materialize(_with_weights(sources, config.weights)), config
        )
        rates = targets.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )
        plan = materialize(_with_selected_attempt(rates, doc_sizes.frame, config))
    copies = _sample_copy_count(col("attempt")).alias("copies")
    return sized_df.join(plan, expr("source <=> name")).select(
        "document", "size", "source_size", "target", copies
    )


def explode_copies(allocations: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in ``copy``."""
    return allocations.where("copies > 0").withColumn(
        "copy", expr("explode(sequence(1L, copies))")
    )


def _sample_copy_count(attempt: Column) -> Column:
    """Stochastically round ``rate``, rounding up with probability equal to its fractional part."""
    uniform = shiftrightunsigned(xxhash64("ticket", attempt), 11) / 2.0**53
    return floor("rate") + (uniform < col("rate") - floor("rate")).cast("bigint")


def _with_selected_attempt(
    sources: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add each source's selected ``attempt``. One aggregation computes the sampled size for all attempts."""
    target = col("target")
    attempts = range(1, config.attempts + 1)
    totals = array(
        *(F.sum(col("size") * _sample_copy_count(lit(attempt))) for attempt in attempts)
    )
    totals_df = (
        doc_sizes.join(sources, expr("source <=> name"))
        .groupBy(*sources.columns)
        .agg(totals.alias("taken"))
    )
    errors = transform(
        "taken",
        lambda total: greatest(F.abs(total - target), target * config.tolerance),
    )
    return totals_df.select(
        *sources.columns,
        array_position(errors, array_min(errors)).cast("int").alias("attempt"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_df = (
        RangePartitions.of(sources, [], [asc_nulls_last("name")])
        .with_row_number("place")
        .frame
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", weight_array[((col("place") - 1) % len(weights)).cast("int")]
    ).drop("place")


def _with_target_sizes(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until uncapped sources use the remaining budget."""
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum("source_size") * float(config.budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        num_capped, next_scale = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or num_capped <= prev_num_capped:
            return sources.withColumn("target", least(weight * scale, cap))
        scale, prev_num_capped = next_scale, num_capped
