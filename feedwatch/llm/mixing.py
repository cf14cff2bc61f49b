"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document has an expected copy count of ``target / source_size``. These are cumulatively summed
per source from a random offset, and a document is emitted once for each integer in its interval.
Documents are sorted by size, so a source misses its target by less than its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedwatch.llm.documents import document_key, word_count
from feedwatch.llm.steps import materialize_step
from feedwatch.operators.joins import skew_join
from feedwatch.operators.ordered import with_running_aggregates

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so the mix does not depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words and number of ``copies``.

    ``source_size`` and ``target`` are the available and target word counts of the row's source.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``; other columns are ignored.
        weights: A mapping from source to weight, where unlisted sources get 0, or a sequence of
            weights assigned round-robin to the sources in code point order.
        share: The size of the mix, as a multiple of the total corpus size.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight among the sources below their cap.
        seed: Random seed. The same seed produces the same mix.

    A null source is treated as a separate source and sorts last. A null text has size 0, and a
    source with no words contributes nothing. Ties on size are broken by hash. Rows with the same
    id, text and source are all counted, and are sampled as one unit of their combined size. Empty
    input returns no rows.
    """
    sizes_df = _compute_unit_sizes(docs)
    return skew_join(
        sizes_df,
        _sample_copy_counts(sizes_df, weights, share, max_repeats, seed),
        "unit",
    ).select(
        "unit.key.doc_id", "unit.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns."""
    sampled_df = _sample_copy_counts(
        _compute_unit_sizes(docs), weights, share, max_repeats, seed
    ).filter(col("copies") > 0)
    keyed_df = docs.select(_sampling_unit(), struct("*").alias("row"))
    copy_number = explode(sequence(lit(1), "copies"))
    return (
        skew_join(keyed_df, sampled_df, "unit")
        .select("row", copy_number)
        .select("row.*")
    )


def _sampling_unit() -> Column:
    return struct("source", document_key().alias("key")).alias("unit")


def _compute_unit_sizes(docs: DataFrame) -> DataFrame:
    return materialize_step(
        docs.select(_sampling_unit(), word_count().alias("size")), "sizes"
    )


def _sample_copy_counts(
    sizes_df: DataFrame, weights: Weights, share: float, max_repeats: float, seed: int
) -> DataFrame:
    """Return the ``source_size``, ``target`` and ``copies`` for each sampling ``unit``."""
    # Wrap the source in a struct to make the join key null-safe.
    sizes_df = sizes_df.withColumn("origin", struct("unit.source"))
    sources_df = sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets_df = _compute_source_targets(
        materialize_step(_weighed(sources_df, weights), "sources"), share, max_repeats
    )
    units_df = sizes_df.groupBy("origin", "unit").agg(F.sum("size").alias("joint_size"))

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    rates_df = skew_join(units_df, targets_df, "origin").withColumn(
        "expected", sampling_rate
    )
    sort_keys = ["joint_size", xxhash64(lit(seed), "unit"), "unit"]
    cumulative_df = with_running_aggregates(
        rates_df, ["origin"], sort_keys, so_far=(F.sum, col("expected"))
    )
    offset = pmod(xxhash64(lit(seed), "origin"), _OFFSET_STEPS) / _OFFSET_STEPS
    interval_end = col("so_far").cast("decimal(32, 12)") + offset.cast(_COPIES_TYPE)
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast(
        "bigint"
    )
    return cumulative_df.select("unit", "source_size", "target", copies.alias("copies"))


def _weighed(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        names = array(
            *(struct(lit(name).cast("string").alias("source")) for name in weights)
        )
        weight_index = array_position(names, col("origin")) - 1
    else:
        sources_df = with_running_aggregates(
            sources_df, [], [source.asc_nulls_last()], rank=(F.sum, lit(1))
        )
        weight_index = (col("rank") - 1) % len(values)
    weight = coalesce(get(lit(values), weight_index.cast("int")), lit(0.0))
    return sources_df.select("origin", "source_size", weight.alias("weight"))


def _compute_source_targets(
    sources_df: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        remaining_words = F.sum(size) * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        scale_expr = try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        num_capped, next_scale = sources_df.agg(count_if(is_capped), scale_expr).first()
        if num_capped <= prev_num_capped or next_scale is None:
            return sources_df.select(
                "origin", size, least(weight * scale, cap).alias("target")
            )
        scale, prev_num_capped = next_scale, num_capped
