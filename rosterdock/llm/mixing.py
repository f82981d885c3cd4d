"""Mix sources to target weights using hash-based sampling, without sorting or shuffling any text.

A source whose target exceeds its size is upsampled in full passes, and the remainder is sampled from the documents
whose hash is below a threshold. Thresholds are found from word-count histograms by source and hash prefix: only the
bucket in which the target is reached is refined, using the next hash bits. A larger budget can only raise a threshold,
so the samples for different budgets are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rosterdock.llm.batches import to_valid_utf8
from rosterdock.llm.words import WORD_PATTERN
from rosterdock.operators.joins import broadcast_if_small, join_lookup
from rosterdock.sources.tables import materialize, scratch_tables

HASH_BITS = 60
BUCKET_BITS = 12


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, word count (``size``) and seeded sampling hash (``draw``).

    A null text has size 0. The result is materialized, so reusing it does not rescan the texts.
    """
    word_count = regexp_count(to_valid_utf8("text"), lit(WORD_PATTERN)).cast("bigint")
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _sampling_hash(seed).alias("draw"),
        ),
        "sizes",
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` word counts for each ``source`` and ``budget``.

    A budget is a fraction of the total word count, allocated in proportion to each source's highest ``weight`` in
    ``weights``. Sources with no positive weight get a target of 0. Targets are capped at ``max_passes`` times the
    source size, and the excess is redistributed to the other sources by weight. Null is treated as a regular source.
    """
    sources = join_lookup(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight")),
        ["source"],
    ).withColumn("budget", explode(lit(sorted(set(map(float, budgets))))))
    cap = col("source_size") * float(max_passes)
    budget_window = Window.partitionBy("budget")
    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all preceding ones are
    # capped and compute the level (words per unit weight) for the rest. The highest level exhausts the budget.
    sort_keys = cap / col("weight"), col("source")
    preceding_window = budget_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    capped_words = F.sum(when(col("weight") > 0, cap)).over(preceding_window)
    remaining_weight = F.sum("weight").over(
        budget_window.orderBy(*map(desc, sort_keys))
    )
    level = (
        col("budget") * F.sum("source_size").over(budget_window)
        - zeroifnull(capped_words)
    ) / remaining_weight
    target = least(cap, zeroifnull(F.max("level").over(budget_window) * col("weight")))
    return sources.withColumn("level", level).select(
        "budget", "source", "source_size", target.alias("target")
    )


def find_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Add the number of full ``passes`` and a sampling ``threshold`` to ``targets``.

    Documents whose hash is below the threshold get one extra copy. The sampled word count differs from the target by
    at most half a document, counting a document and its duplicate rows as one.
    """
    passes = zeroifnull(floor(try_divide("target", "source_size")))
    remaining_words = col("target") - passes * col("source_size")
    initial_columns = {
        "passes": passes,
        "wanted": remaining_words,
        "threshold": lit(0).cast("bigint"),
    }
    with scratch_tables(sizes.sparkSession) as checkpoint:
        state = checkpoint(targets.withColumns(initial_columns))
        for shift in range(HASH_BITS, 0, -bucket_bits):
            metrics = Observation()
            refined = _refine_thresholds(
                sizes, state, shift, max(shift - bucket_bits, 0)
            )
            state = checkpoint(
                refined.observe(metrics, count_if(col("wanted") > 0).alias("unsettled"))
            )
            if not metrics.get["unsettled"]:
                break
        return materialize(state.drop("wanted"), "thresholds")


def _refine_thresholds(
    sizes: DataFrame, state: DataFrame, shift: int, next_shift: int
) -> DataFrame:
    """Narrow each threshold with ``wanted > 0`` from a bucket of width ``2**shift`` to one of ``2**next_shift``."""
    unresolved = state.filter("wanted > 0").select(
        "budget", "source", "threshold", "wanted"
    )
    histogram = (
        join_lookup(sizes, broadcast_if_small(unresolved), ["source"], "inner")
        .filter(shiftright("draw", shift) == shiftright("threshold", shift))
        .groupBy(
            "budget", "source", "wanted", shiftright("draw", next_shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_window = (
        Window.partitionBy("budget", "source")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remainders = histogram.withColumn(
        "rest", col("wanted") - zeroifnull(F.sum("words").over(preceding_window))
    )
    # Include a bucket with a single distinct hash if that brings the total closer to the target.
    updates = remainders.filter("rest > 0 AND rest <= words").selectExpr(
        "budget",
        "source",
        f"if(lowest = highest, lowest + int(2 * rest >= words), shiftleft(bucket, {next_shift})) AS moved_to",
        "if(lowest = highest, 0, rest) AS rest",
    )
    updated_columns = {
        "threshold": coalesce("moved_to", "threshold"),
        "wanted": zeroifnull("rest"),
    }
    return (
        join_lookup(state, updates, ["budget", "source"])
        .withColumns(updated_columns)
        .drop("moved_to", "rest")
    )


def _with_copy_counts(df: DataFrame, thresholds: DataFrame, budget: float) -> DataFrame:
    budget_thresholds = thresholds.filter(col("budget") == budget).drop("budget")
    copies = col("passes") + (col("draw") < col("threshold")).cast("bigint")
    return join_lookup(
        df, broadcast_if_small(budget_thresholds), ["source"]
    ).withColumn("copies", zeroifnull(copies))


def build_mix_report(
    sizes: DataFrame, thresholds: DataFrame, budget: float
) -> DataFrame:
    """Report the number of ``copies`` and sampled words (``taken``) for each row of ``sizes`` under ``budget``."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    with_counts = _with_copy_counts(sizes, thresholds, budget)
    return with_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sample_mix(
    docs: DataFrame, thresholds: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Sample the mix for ``budget``, emitting one row per copy and preserving the input columns regardless of name.

    ``seed`` must match the one passed to ``measure_documents``. Rows with the same id, text and source get the same
    number of copies. Rows with no words are sampled normally, unless their entire source has no words. Empty input
    returns an empty DataFrame.
    """
    hashed = docs.select(
        struct("*").alias("row"), "source", _sampling_hash(seed).alias("draw")
    )
    replicated = _with_copy_counts(hashed, thresholds, budget).selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    )
    return replicated.select("row.*")
