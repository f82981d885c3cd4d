"""Tests that chunked token counts match the tokenizer libraries' counts for whole texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from rosterdock.llm.token_counts import TokenCounter, count_tokens, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    with_duplicates_and_conflicting_columns,
)


def reference_token_counts(path, texts):
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    rng, path = random.Random(5), tokenizer_path(name)
    fragments = [
        *"    \n\r\t\u00a0\u3000\u2028\u180e\x85\x1f\x7f▁éΣ\u0301я日.1'",
        "the",
        "'s",
        "<|endoftext|>",
        "<s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text(50_000),
        "x" * 5000,
        *["".join(rng.choices(fragments, k=k % 20)) for k in range(4000)],
    ]
    rows = collect_sorted_by_id(count_tokens(documents(spark, texts), path))
    assert TokenCounter(path).separators == (
        b" " if name.endswith(".model") else b" \t\n\r"
    )
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        path, [text or "" for text in texts]
    )
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_text_is_not_split_or_truncated_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "joining.json")
    tokenizer.normalizer = normalizers.Replace(" ", "")
    expected = len(tokenizer.encode("to get her " * 20))
    tokenizer.enable_truncation(4)
    tokenizer.save(path)
    assert (
        count_tokens(documents(spark, ["to get her " * 20]), path).first().n_tokens
        == expected
    )


def test_handles_token_limit_duplicates_conflicting_columns_and_empty_input(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = collect_sorted_by_id(
        count_tokens(
            with_duplicates_and_conflicting_columns(
                documents(spark, ["a " * 2048, "a " * 2049]), "n_tokens"
            ),
            path,
        )
    )
    assert [(row["n_tokens"], row["over_limit"]) for row in rows] == [
        (2048, False)
    ] * 2 + [(2049, True)] * 2
    assert count_tokens(documents(spark, []), path).collect() == []
