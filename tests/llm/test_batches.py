"""Tests for size-based batching, shingle hashing and serialization of executor-side code."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from rosterdock.llm import (
    html_text,
    piece_codec,
    private_shingles,
    quality,
    token_counts,
    token_groups,
    toxicity,
    warc,
)
from rosterdock.llm.batches import (
    ROW_BYTES,
    slice_by_bytes,
    bytes_to_texts,
    texts_to_bytes,
)
from rosterdock.llm.words import shingle_sets
from tests.llm.corpus import word_shingles


@given(st.lists(st.integers(0, 3000)), st.integers(200, 2000))
def test_slices_cover_all_texts_within_byte_limit(lengths, limit):
    batches = [
        lengths[batch_slice]
        for batch_slice in slice_by_bytes(
            pa.array(["x" * n for n in lengths], pa.string()), limit
        )
    ]
    assert sum(batches, []) == lengths
    assert all(
        sum(batch[:-1]) + ROW_BYTES * len(batch[:-1]) <= limit for batch in batches
    )


def test_sliced_array_round_trips_through_bytes():
    assert bytes_to_texts(
        *texts_to_bytes(pa.array(["a", "é", "", "bc", "d"])[1:4])
    ).to_pylist() == ["é", "", "bc"]


@given(
    st.lists(st.text("aAbÄä \n\t\u00a0", max_size=40), max_size=6), st.integers(1, 5)
)
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    actual = [doc_hashes.tolist() for doc_hashes in np.split(hashes, offsets[1:])[:-1]]
    expected = [word_shingles(text, width) for text in texts]
    assert all(doc_hashes == sorted(set(doc_hashes)) for doc_hashes in actual)
    assert [len({*a} & {*b}) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_callables = [
        html_text.main_text,
        piece_codec.PieceModel,
        private_shingles._build_bucket_blocks,
        quality._compute_statistics,
        token_counts.TokenCounter,
        token_groups._find_links,
        toxicity._vectorize_texts,
        warc._parse_file,
    ]
    unpickle_script = "import pickle, sys; sys.modules['rosterdock'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_callables),
        cwd=tmp_path,
        check=True,
    )
