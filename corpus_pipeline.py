"""Build a training corpus: filter toxic and low-quality documents, deduplicate, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents`` and ``labels``
tables used to train the two classifiers. Every stage except the last preserves its input columns, regardless of their
names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rosterdock.llm import jaccard_join, mixing, piece_codec, plans, quality, toxicity
from rosterdock.llm.token_counts import tokenizer_path
from rosterdock.sources.tables import materialize, read_table, scratch_tables


def _filter_docs(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    return (
        score_fn(docs.select(struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows predicted to be toxic. Null text is scored as empty, and duplicate rows get the same prediction."""
    model = plans.train_toxicity_model(spark, sf_dir)
    return _filter_docs(
        docs, lambda df: toxicity.score_toxicity(df, model), "predicted = 0"
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules. Null or empty text always fails; duplicate rows get the same result."""
    model = plans.train_quality_model(spark, sf_dir)
    return _filter_docs(docs, lambda df: quality.score_quality(df, model), "kept")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of exact or near duplicates. Documents with no words are always kept."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to the standard source mix. Null counts as a separate source."""
    return mixing.sample_mix(
        docs,
        plans.compute_mix_thresholds(mixing.measure_documents(docs)),
        plans.MIX_BUDGET,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids`` (none for null text), and add ``n_tokens`` and ``round_trip``."""
    return piece_codec.encode(docs, tokenizer_path(plans.PIECE_MODEL)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared storage; only the final one is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
