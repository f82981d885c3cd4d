"""Predefined plans that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url,
html). Each plan takes ``(spark, data_dir)`` and processes its entire input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    get,
    inline,
    lit,
    regexp_extract,
    row_number,
    struct,
)

from rosterdock.llm import (
    html_text,
    mixing,
    piece_codec,
    quality,
    token_counts,
    toxicity,
    url_filters,
    warc,
)
from rosterdock.llm.boosting import Forest
from rosterdock.llm.jaccard_join import jaccard_join
from rosterdock.session import repartition_small_input, new_scratch_path
from rosterdock.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Weights are assigned round-robin to sources in name order. Their shared budget is a multiple of the total word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
URL_LIST = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality model on the labelled documents in ``data_dir``."""
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def compute_mix_thresholds(sizes: DataFrame) -> DataFrame:
    """Compute the sampling thresholds for the default mix from the output of ``mixing.measure_documents``."""
    weight_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        sizes.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(SOURCE_WEIGHTS)), weight_index))
    )
    return mixing.find_thresholds(
        sizes, mixing.compute_source_targets(sizes, weights, [MIX_BUDGET], MAX_PASSES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for training data."""
    scored = quality.score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the default mix, along with its source's size and target."""
    sizes = mixing.measure_documents(_read_documents(spark, data_dir))
    return mixing.build_mix_report(sizes, compute_mix_thresholds(sizes), MIX_BUDGET)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text."""
    pages = repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    with_counts = token_counts.count_tokens(
        _read_documents(spark, data_dir),
        token_counts.tokenizer_path(COUNTING_TOKENIZER),
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return jaccard_join(read_table(spark, data_dir, "documents"), count_links=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page based only on its URL.

    Rules are mined from pages that match ``URL_LIST`` and from pages whose URL ends in the id of a labelled document.
    The latter count as blocked if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    entries = array(*[struct(*map(lit, entry)) for entry in URL_LIST])
    url_list = (
        spark.range(1, numPartitions=1)
        .select(inline(entries))
        .toDF("host", "path", "verdict")
    )
    doc_id = regexp_extract(
        url_filters.extract_path(col("url")), r"/(\d+)\D*$", 1
    ).try_cast("bigint")
    doc_labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS is_bad"
    )
    labelled_urls = (
        pages.select("url", doc_id.alias("doc_id"))
        .distinct()
        .join(url_filters.match_url_list(pages, url_list), "url", "left")
        .join(doc_labels, "doc_id", "left")
        .selectExpr("url", "coalesce(verdict = 'block', is_bad) AS blocked")
    )
    return url_filters.classify_urls(
        pages, url_list, url_filters.mine_rules(labelled_urls)
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back the record index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages").selectExpr(
            "page_id", "url", "html AS payload"
        ),
        archive_dir,
    )
    index = warc.read_index(spark, archive_dir)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids with BPE-dropout and report whether they decode to the original text."""
    encoded = piece_codec.encode(
        _read_documents(spark, data_dir), token_counts.tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label, if any, was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
