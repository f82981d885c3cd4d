"""Tests for the BPE codec: parity with SentencePiece and a reference BPE-dropout encoder, and lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rosterdock.llm.piece_codec import PieceModel, _dropout_hashes, decode, encode
from rosterdock.llm.token_counts import tokenizer_path
from rosterdock.llm.words import splitmix64_finalize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    generate_prose,
    table,
    with_duplicates_and_conflicting_columns,
)

LONG_UNBROKEN_TEXTS = [
    " " * 61,
    " " * 62,
    " " * 500,
    "a" * 3000,
    "thequickbrownfox" * 40,
    "-" * 63 + "=" * 200,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


def test_ids_match_sentencepiece_without_dropout(spark, path):
    texts = [*EDGE_CASE_TEXTS, *LONG_UNBROKEN_TEXTS, long_text()]
    rows = collect_sorted_by_id(encode(documents(spark, texts), path, dropout=0))
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in texts]
    )
    assert [row["ids"] for row in rows] == expected


def test_dropout_matches_whole_text_reference_encoder(path, model):
    processor = SentencePieceProcessor(model_file=path)
    rng = random.Random(6)

    def reference_encode(text, key):
        pieces = list(enumerate(f" {text}".replace(" ", "▁")))
        dropped_merges = set()
        while candidates := [
            (-processor.get_score(piece_id), offset, i, piece_id, left)
            for i, ((offset, left), (_, right)) in enumerate(zip(pieces, pieces[1:]))
            if (piece_id := processor.piece_to_id(left + right))
            and (offset, piece_id, left) not in dropped_merges
        ]:
            _, offset, i, piece_id, left = min(candidates)
            if _dropout_hashes(
                splitmix64_finalize(np.array([key], np.uint64)) + offset,
                np.array([piece_id]),
            )[0] < int(0.3 * 2**53):
                dropped_merges.add((offset, piece_id, left))
            else:
                pieces[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]
        return [processor.piece_to_id(piece) for _, piece in pieces]

    texts = [generate_prose(rng, 15).replace("\n", " ") for _ in range(10)] + [
        "international" * 9,
        " " * 70,
        "a" * 20,
    ]
    actual = model.encode(pa.array(texts), np.arange(len(texts)), 0.3).to_pylist()
    assert actual == [reference_encode(text, key) for key, text in enumerate(texts)]


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("▁ the\n"), max_size=5),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_arbitrary_text_round_trips(model, texts, dropout):
    ids = model.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_depends_on_seed_but_not_partitioning(spark, path):
    text = generate_prose(random.Random(7), 300)
    docs = documents(spark, [text] * 4)

    def encode_ids(df, **options):
        return [
            tuple(row["ids"])
            for row in collect_sorted_by_id(encode(df, path, **options))
        ]

    default_ids = encode_ids(docs)
    reseeded_ids = encode_ids(docs, seed=1)
    no_dropout_ids = encode_ids(docs, dropout=0)
    assert default_ids == encode_ids(docs.coalesce(1))
    assert len({*default_ids, *reseeded_ids}) == 8 and len(no_dropout_ids[0]) < min(
        map(len, default_ids)
    )
    assert (
        SentencePieceProcessor(model_file=path).decode(list(map(list, default_ids)))
        == [text] * 4
    )


def test_edge_case_rows_round_trip(spark, path):
    texts = [*EDGE_CASE_TEXTS, *LONG_UNBROKEN_TEXTS, "▁ literal▁marks ▁", long_text()]
    docs = with_duplicates_and_conflicting_columns(
        table(spark, [(n or None, text, None) for n, text in enumerate(texts)]),
        "ids",
        "round_trip",
    )
    rows = collect_sorted_by_id(
        decode(encode(docs, path).withColumnRenamed("text", "sent"), path)
    )
    assert len(rows) == 2 * len(texts) and rows[::2] == rows[1::2]
    assert all(row["text"] == (row["sent"] or "") and row["round_trip"] for row in rows)
    assert all(row["n_tokens"] == len(row["ids"]) for row in rows)
    assert decode(encode(documents(spark, []), path), path).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    encoded_df = table(
        spark,
        [(0, None), (1, [1, 261, None, -5, 99999, 2]), (2, [258])],
        "doc_id bigint, ids array<int>",
    )
    assert [row["text"] for row in collect_sorted_by_id(decode(encoded_df, path))] == [
        "",
        "t",
        "\ufffd",
    ]
