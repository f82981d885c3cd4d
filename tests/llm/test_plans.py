"""Tests that the predefined plans process every sample row and match non-Spark reference implementations."""

import hashlib
import html
import re
from collections import Counter
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from rosterdock.llm import plans
from rosterdock.llm.token_counts import tokenizer_path
from tests.llm.corpus import collect_sorted_by_id, split_words
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters
from tests.llm.test_quality import reference_text_statistics
from tests.llm.test_token_counts import reference_token_counts


@pytest.fixture(scope="module")
def texts(small_dir):
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def pages(small_dir):
    return pq.read_table(f"{small_dir}/pages.parquet").sort_by("page_id").to_pylist()


def test_quality_verdicts(spark, small_dir, texts):
    for text, row in zip(
        texts,
        collect_sorted_by_id(plans.quality_verdicts(spark, small_dir)),
        strict=True,
    ):
        assert reference_text_statistics(text).items() <= row.items() and not (
            row["base_failed"] and row["kept"]
        )


def test_source_mix(spark, small_dir, texts):
    rows = collect_sorted_by_id(plans.source_mix(spark, small_dir))
    sampled_words = Counter()
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    for row in rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for (source, target), n_words in sampled_words.items():
        assert (
            abs(n_words - target)
            <= max(row["size"] for row in rows if row["source"] == source) / 2
        )


def test_page_texts(spark, small_dir, pages):
    for page, row in zip(
        pages,
        collect_sorted_by_id(plans.page_texts(spark, small_dir), "page_id"),
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        assert row["text"] == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )


def test_document_lengths(spark, small_dir, texts):
    expected = reference_token_counts(tokenizer_path(plans.COUNTING_TOKENIZER), texts)
    assert [
        row["n_tokens"]
        for row in collect_sorted_by_id(plans.document_lengths(spark, small_dir))
    ] == expected


def test_near_duplicate_groups(spark, small_dir, texts):
    actual = sorted(map(tuple, plans.near_duplicate_groups(spark, small_dir).collect()))
    assert actual == [row[:3] for row in brute_force_jaccard_clusters(texts, 80, 5)]


def test_url_verdicts(spark, small_dir, pages):
    for page, row in zip(
        pages,
        collect_sorted_by_id(plans.url_verdicts(spark, small_dir), "page_id"),
        strict=True,
    ):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in plans.URL_LIST
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        longest_match = max(
            matching_rules, default=(0, None, "block" if row["mined_rule"] else "allow")
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            *longest_match[1:],
        )


def test_archived_pages(spark, small_dir, pages):
    digests = [
        row["payload_digest"]
        for row in collect_sorted_by_id(
            plans.archived_pages(spark, small_dir), "page_id"
        )
    ]
    assert digests == [
        hashlib.sha256(page["html"].encode()).hexdigest() for page in pages
    ]


def test_piece_encodings(spark, small_dir, texts):
    processor = SentencePieceProcessor(model_file=tokenizer_path(plans.PIECE_MODEL))
    assert (
        processor.decode(
            [
                row["ids"]
                for row in collect_sorted_by_id(plans.piece_encodings(spark, small_dir))
            ]
        )
        == texts
    )
