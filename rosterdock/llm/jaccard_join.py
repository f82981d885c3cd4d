"""Link and cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

The join has no false negatives. Identical sets are deduplicated first, and sets with too many private shingles (those
found in no other set) to meet the threshold are pruned. The remaining sets are matched through a token-group matrix,
and the resulting links are clustered into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    max_by,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from rosterdock.llm import token_groups
from rosterdock.llm.batches import build_list_array, to_valid_utf8, with_arrow_columns
from rosterdock.llm.private_shingles import count_private_shingles, hash_shingle_sets
from rosterdock.llm.words import SHINGLE_WORDS, shingle_sets
from rosterdock.operators.components import connected_components
from rosterdock.operators.joins import broadcast_if_small, build_key_filter, join_lookup
from rosterdock.session import session_defaults
from rosterdock.sources.tables import Materializer, materialize, scratch_tables

MIN_SIMILARITY_PERCENT = 80
# A probe token shared by more groups than this is hot, making it worthwhile to skip links that change no component.
HOT_TOKEN_GROUPS = 16

# Each step is materialized to a table, so its shuffle files can be cleaned up.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def jaccard_join(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    count_links: bool = True,
    group_load: int = token_groups.GROUP_LOAD,
) -> DataFrame:
    """Return one row per integer ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Each component is identified by its smallest id. Null texts and texts with no words have
    no shingles or links. Rows are deduplicated by id, keeping the text with the highest hash, and rows with a null id
    are dropped. Other columns are ignored, and empty input returns an empty DataFrame.

    Counting links is quadratic in the number of near duplicates of a text. With ``count_links=False``, ``n_links`` is
    omitted and documents already known to be connected are not compared; the components are the same.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            "The similarity has to lie above 0 and at most at 100 percent."
        )
    texts = docs.select(
        col("doc_id").cast("bigint"), to_valid_utf8("text").alias("text")
    ).filter("doc_id IS NOT NULL")
    texts = texts.withColumn("variant", xxhash64("text"))
    with session_defaults(docs.sparkSession, _SPARK_CONF), scratch_tables(
        docs.sparkSession
    ) as checkpoint:
        metrics = Observation()
        summaries = checkpoint(
            _summarize_shingle_sets(texts, shingle_size).observe(
                metrics, zeroifnull(F.sum("n_shingles")).alias("total")
            )
        )
        sets = checkpoint(
            _deduplicate_sets(
                summaries,
                count_private_shingles(texts, shingle_size, metrics.get["total"]),
            )
        )
        candidates = sets.filter(
            f"100 * (n_shingles - n_private) >= {min_percent} * n_shingles"
        )
        groups = checkpoint(
            token_groups.build_groups(
                checkpoint(_with_tokens(candidates, texts, shingle_size)), group_load
            )
        )
        probes = checkpoint(token_groups.build_probes(groups, min_percent))
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component, set_id, doc_id) AS component_id",
        ]
        if count_links:
            pairs = token_groups.find_candidate_pairs(probes, min_percent)
            links = checkpoint(token_groups.open_groups(groups, pairs, min_percent))
            sets = sets.join(
                links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
                "set_id",
                "left",
            )
            columns.append("zeroifnull(copies - 1) + zeroifnull(n_links) AS n_links")
        else:
            links = _find_spanning_links(
                groups, probes, min_percent, group_load, checkpoint
            )
        sets = sets.drop("n_shingles").join(_find_components(links), "set_id", "left")
        return materialize(
            join_lookup(summaries, sets, ["digest"]).selectExpr(*columns), "components"
        )


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, the one with the smallest id, preserving the input columns.

    Rows with a null id and documents with no words are kept. As long as the ids to drop can be broadcast, text is
    shuffled only for duplicate ids, at one row per id per task.
    """
    ids_to_drop = (
        jaccard_join(docs, min_percent, shingle_size, count_links=False)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    duplicate_ids = materialize(
        duplicate_ids.join(ids_to_drop, "doc_id", "left_anti"), "shared-ids"
    )
    rows = docs.select(
        struct("*").alias("row"),
        "doc_id",
        xxhash64(to_valid_utf8("text")).alias("variant"),
    )
    unique_rows = rows.join(
        broadcast_if_small(ids_to_drop.union(duplicate_ids)), "doc_id", "left_anti"
    )
    duplicate_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", "variant").alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _summarize_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each id's highest text hash (``variant``), with the ``digest`` and size of that text's shingle set."""

    def summarize_batch(batch: pa.Array) -> dict:
        hashes, offsets = shingle_sets(batch, shingle_size)
        return {
            "digest": pa.array(hash_shingle_sets(hashes, offsets), pa.binary()),
            "n_shingles": np.diff(offsets),
        }

    summaries = with_arrow_columns(
        texts, summarize_batch, "digest binary, n_shingles bigint", col("text")
    )
    deduplicated = summaries.groupBy("doc_id").agg(
        F.max(struct("variant", "digest", "n_shingles")).alias("chosen")
    )
    return deduplicated.select("doc_id", "chosen.*")


def _deduplicate_sets(summaries: DataFrame, private_counts: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, keyed by its smallest id, with ``copies`` and ``n_private`` counts."""
    sets = summaries.filter("n_shingles > 0").groupBy("digest")
    sets = sets.agg(
        F.min("doc_id").alias("set_id"),
        min_by("variant", "doc_id").alias("set_variant"),
        F.max("n_shingles").alias("n_shingles"),
        count("*").alias("copies"),
    )
    max_private_counts = private_counts.groupBy("digest").agg(
        F.max("n_private").alias("n_private")
    )
    return sets.join(max_private_counts, "digest", "left").fillna({"n_private": 0})


def _with_tokens(sets: DataFrame, texts: DataFrame, shingle_size: int) -> DataFrame:
    def tokenize_batch(batch: pa.Array) -> dict:
        hashes, offsets = shingle_sets(batch, shingle_size)
        # Flip the sign bit to preserve the sort order of unsigned hashes when viewed as signed.
        return {
            "tokens": build_list_array(
                (hashes ^ np.uint64(2**63)).view(np.int64), offsets
            )
        }

    set_texts = texts.selectExpr("doc_id AS set_id", "variant AS set_variant", "text")
    set_texts = (
        build_key_filter(sets.select("set_id"))(set_texts)
        .groupBy("set_id", "set_variant")
        .agg(F.min("text").alias("text"))
    )
    with_text = set_texts.join(sets, ["set_id", "set_variant"])
    tokenized = with_arrow_columns(
        with_text, tokenize_batch, "tokens array<bigint>", col("text")
    )
    return tokenized.selectExpr("set_id", "copies", "tokens", "bigint(NULL) AS label")


def _find_components(links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select("set_id").distinct(), links.select("set_id", "root")
    )
    return components.withColumnRenamed("node", "set_id")


def _find_spanning_links(
    groups: DataFrame,
    probes: DataFrame,
    min_percent: int,
    group_load: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Find a subset of links that yields the same components as running ``open_groups`` on all candidate pairs.

    Groups that share a hot token are first compared with one representative group, which connects most near
    duplicates. Their members are then regrouped with a separate label for each large component, and all candidate
    pairs are verified except those within the same label.
    """
    hot_tokens = probes.groupBy("token").agg(
        F.min("group_id").alias("other_id"), count("*").alias("groups")
    )
    hot_tokens = checkpoint(hot_tokens.filter(col("groups") > HOT_TOKEN_GROUPS))
    if hot_tokens.isEmpty():
        return checkpoint(
            token_groups.open_groups(
                groups,
                token_groups.find_candidate_pairs(probes, min_percent),
                min_percent,
            )
        )
    hot_pairs = (
        probes.join(hot_tokens, "token").select("group_id", "other_id").distinct()
    )
    pairs = token_groups.find_candidate_pairs(
        probes, min_percent, probes.join(hot_tokens, "token", "left_anti")
    )
    links = checkpoint(
        token_groups.open_groups(
            groups, pairs.union(hot_pairs.filter("group_id != other_id")), min_percent
        )
    )

    large_components = _find_components(links).filter(
        col("size") * token_groups.MEMBER_LOAD >= group_load
    )
    hot_members = groups.join(hot_pairs, "group_id", "left_semi").select(
        inline("members")
    )
    labelled = hot_members.join(
        large_components.selectExpr("set_id", "component AS label"), "set_id", "left"
    )
    groups = checkpoint(token_groups.build_groups(checkpoint(labelled), group_load))
    probes = checkpoint(token_groups.build_probes(groups, min_percent))
    pairs = token_groups.find_candidate_pairs(
        probes, min_percent, token_groups.select_minority_probes(probes)
    )
    return links.union(checkpoint(token_groups.open_groups(groups, pairs, min_percent)))
