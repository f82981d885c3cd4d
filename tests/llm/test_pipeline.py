"""Stage-by-stage and end-to-end tests for the corpus pipeline, using sample documents and injected test cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rosterdock.llm import piece_codec, plans
from rosterdock.llm.token_counts import tokenizer_path
from rosterdock.sources.tables import materialize, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    long_text,
    table,
    with_duplicates_and_conflicting_columns,
    split_words,
)


def test_each_stage_filters_expected_documents(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    clean_df = labelled_df.filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 2000"
    ).orderBy("doc_id")
    first, second, third = (row.text for row in clean_df.take(3))
    rng = random.Random(13)
    # Synthetic test data: inject insults and symbols into clean texts.
    cases = {
        "clean": first,
        "toxic": " ".join(
            rng.choice([word] * 30 + ["idiot", "stupid", "moron"])
            for word in split_words(second)
        ),
        "junk": " ".join(f"{word}###" for word in split_words(third)),
        "near copy": f"{first} The end.",
    }
    texts = [*cases.values(), *EDGE_CASE_TEXTS]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, long_text(), "long")
    ]
    docs = with_duplicates_and_conflicting_columns(
        table(spark, rows), "score", "kept", "row", "component_id", "copies", "n_words"
    )
    input_dtypes, counts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, medium_dir), name)
        counts_by_stage[name] = Counter(
            row.doc_id
            for row in docs.filter("source IS NULL AND kept = 'mine'").collect()
        )
    assert (
        counts_by_stage["toxicity"].items() >= {0: 2, 2: 2, 3: 2, 4: 2, 5: 2}.items()
        and 1 not in counts_by_stage["toxicity"]
    )
    assert counts_by_stage["quality"] == {0: 2, 3: 2}
    assert counts_by_stage["near_duplicates"] == {0: 1}
    assert counts_by_stage["mixing"] == counts_by_stage["encoding"] == {0: 2}


def test_run_encodes_sampled_documents(spark, small_dir):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_dir, "documents").collect()
    }
    rows = piece_codec.decode(
        corpus_pipeline.run(spark, small_dir), tokenizer_path(plans.PIECE_MODEL)
    ).collect()
    copies = Counter(row.doc_id for row in rows)
    assert all(row.round_trip and row.text == texts[row.doc_id] for row in rows)
    assert len(texts) / 2 < len(copies) == len({row.text for row in rows}) < len(texts)
    assert set(copies.values()) == {1, 2}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, small_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), small_dir
        ).collect()
        == []
    )
