"""Mix sources according to target weights, using only built-in DataFrame functions.

Each source is ordered by a pseudorandom hash key and read, over multiple epochs if needed, until its word budget is
met exactly. Rows are range-partitioned on that key. Tasks sort and sum each range separately and exchange only the
per-range totals, so no single task has to process an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fluxloom.llm.frames import ROW, pack_rows, unpack_rows
from fluxloom.llm.texts import first_words, word_count
from fluxloom.session import checkpoint, get_parallelism

_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix."""

    share: float = 1.0
    """The size of the mix, as a fraction of the corpus."""
    max_epochs: int = 3
    """Maximum number of passes over a source. Any shortfall is redistributed among the other sources by weight."""
    seed: int = 42


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order and null last."""
    by_name = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(by_name)
    sources = checkpoint(sources.withColumn("range", F.spark_partition_id()))
    offsets = (
        sources.groupBy("range")
        .count()
        .select(
            "range", _exclusive_cumsum("count", Window.orderBy("range")).alias("at")
        )
    )
    rank = (
        F.col("at")
        + F.row_number().over(Window.partitionBy("range").orderBy(by_name))
        - 1
    )
    return sources.join(offsets, "range").select(
        "source", F.lit(list(weights))[rank % len(weights)].alias("weight")
    )


def _with_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Add a `target` column: each source's weight times a common scale factor, capped by its `max_epochs` limit."""
    weights = weights.groupBy(F.struct("source").alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        sizes.join(weights, "source", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    limit = F.col("source_size").cast("double") * config.max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        remaining_budget = F.sum("source_size") * config.share - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", F.least(weight * scale, limit).alias("target")
            )
        scale = next_scale


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    tie_break: Column,
    config: MixConfig,
) -> DataFrame:
    """Return the packed rows with `size`, `source_size`, `target`, `position` and `taken` columns."""
    range_bits = (_RANGES_PER_TASK * get_parallelism(docs.sparkSession)).bit_length()
    doc_id = F.col(ROW)["doc_id"]
    packed = (
        pack_rows(
            docs,
            source=F.struct("source"),
            size=F.greatest(size.cast("long"), F.lit(0)),
            tie_break=tie_break,
        )
        .withColumn(
            "key",
            F.xxhash64(
                F.lit(config.seed),
                doc_id,
                "size",
                F.when(F.isnull(doc_id), F.col("tie_break")),
            ),
        )
        .withColumn("range", F.shiftright("key", 64 - range_bits))
    )
    range_totals = checkpoint(
        packed.groupBy("source", "range").agg(F.sum("size").alias("total"))
    )
    targets = _with_source_targets(
        range_totals.groupBy("source").agg(F.sum("total").alias("source_size")),
        weights,
        config,
    )
    ranges = range_totals.withColumn(
        "start",
        _exclusive_cumsum("total", Window.partitionBy("source").orderBy("range")),
    )
    range_window = Window.partitionBy("source", "range").orderBy(
        "key", doc_id, "tie_break"
    )

    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, source_size)
    remainder = budget % source_size
    partial_epoch_size = F.least(
        "size", F.greatest(remainder - F.col("position"), F.lit(0))
    )
    return (
        packed.join(ranges.join(targets, "source").hint("merge"), ["source", "range"])
        .withColumn(
            "position", F.col("start") + _exclusive_cumsum("size", range_window)
        )
        .withColumn("taken", full_epochs * F.col("size") + partial_epoch_size)
    )


def plan_mix(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how much to sample from each row of `doc_sizes` (doc_id, source, size), given `weights` (source, weight).

    Adds `source_size`, `target` (the source's budget in the mix), `position` (the cumulative size of the preceding
    rows in the source's order) and `taken` (the sampled size across all epochs). Each source's `taken` values sum
    exactly to its rounded target. Sizes may be in any unit, such as tokens.

    Null or negative sizes and weights are treated as 0, as is the weight of an unlisted source. Null is treated as a
    separate source. Duplicate rows are each counted and preserved, and are adjacent in the order. Other columns are
    preserved unless their names collide with an output column, and empty input produces empty output.
    """
    plan = _build_mix_plan(doc_sizes, weights, F.col("size"), F.col("size"), config)
    return unpack_rows(plan, "size", "source_size", "target", "position", "taken")


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix, sized in words, emitting each row of `docs` (doc_id, text, source) once per `epoch` that samples it.

    The document that exhausts a source's budget is truncated to fit; `n_words` is the word count of each row's text.
    Documents without words are never sampled. Documents with a null id are ordered using a hash of their text, which
    also breaks ties on id and size. All other cases are handled as in `plan_mix`.
    """
    size, text = F.col("size"), F.col(ROW)["text"]
    sampled = (
        _build_mix_plan(
            docs, weights, word_count(F.col("text")), F.xxhash64("text"), config
        )
        .filter("taken > 0")
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int((taken - 1) div size)"))),
        )
        .withColumn("n_words", F.least(size, F.col("taken") - F.col("epoch") * size))
        .withColumn(
            "text",
            F.when(
                F.col("n_words") < size, first_words(text, F.col("n_words"))
            ).otherwise(text),
        )
    )
    return unpack_rows(sampled, "text", "epoch", "n_words")
