"""Sample a bounded number of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from rosterdock.llm.batches import to_valid_utf8

MAX_EXAMPLES = 20_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` documents, sampled by a hash of ``doc_id``.

    Labels other than 0 and 1 are ignored, as are IDs with conflicting labels. If an ID has multiple texts, the first in
    sort order is used. Examples are deduplicated so that repeated texts do not dominate the sample.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", to_valid_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
