"""Compute exact token counts with a pretrained tokenizer, without materializing each text's token sequence.

Texts are split at whitespace that no token can span. Each distinct segment in a batch is encoded once, in chunks of
equal byte size, and only the token counts are kept and summed per text. A long text thus costs no more than many short ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterdock.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    to_valid_utf8,
    bytes_to_texts,
    texts_to_bytes,
    with_arrow_columns,
)

CONTEXT_TOKENS = 2048
# Byte budgets for a batch of texts whose segments are deduplicated together, and for a single tokenizer call.
POOL_BYTES = 16 * 2**20
ENCODE_BYTES = 2**20

# Non-ASCII whitespace and the SentencePiece space marker. It is unsafe to split at a space that follows one of these.
_MULTIBYTE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
] + ["▁".encode()]
_PROBE_TEXT = "It's one of the  best in the U.S., is n't it ? \n 1 2 34,  é ́ ▁ 日本 語 x\t y.\n\nz;\r\n\t1\n2 "
# Candidate sets of characters to split before. The first that preserves the probe text's token count is used.
_SEPARATORS = (b" \t\n\r", b" ", b"")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenCounter:
    """Count tokens using an in-memory copy of a SentencePiece ``.model`` file or a ``tokenizers`` ``.json`` file.

    No special tokens, truncation or padding are applied. If tokens can span line breaks, texts are split only at
    spaces. If they can also span spaces, texts are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.content = Path(path).read_bytes()
        self.is_sentencepiece = path.endswith(".model")
        self._lengths = None
        for separators in _SEPARATORS[self.is_sentencepiece :]:
            self.separators = separators
            if self.count(pa.array([_PROBE_TEXT])).tolist() == self._load()(
                [_PROBE_TEXT]
            ):
                break

    def __getstate__(self) -> dict:
        return {**vars(self), "_lengths": None}

    def _load(self) -> Callable[[list[str]], list[int]]:
        if self._lengths is None and self.is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=self.content)
            self._lengths = lambda texts: list(
                map(len, processor.encode(texts, num_threads=1))
            )
        elif self._lengths is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._lengths = lambda texts: list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )
        return self._lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = texts_to_bytes(texts)
        split_points = _find_safe_split_points(data, offsets, self.separators)
        bounds = np.sort(np.concatenate([offsets, split_points]))
        first_segment_indices = np.arange(len(offsets)) + np.searchsorted(
            split_points, offsets
        )
        if self.is_sentencepiece:
            # SentencePiece prepends a space to each input, so drop the space at each split point.
            data = np.delete(data, split_points)
            bounds = bounds - np.searchsorted(split_points, bounds)
        segments = pc.dictionary_encode(bytes_to_texts(data, bounds))
        chunks = (
            segments.dictionary[span].to_pylist()
            for span in slice_by_bytes(segments.dictionary, ENCODE_BYTES)
        )
        token_counts = np.concatenate(
            [np.array(self._load()(chunk), np.int64) for chunk in chunks]
        )
        return np.diff(
            lengths_to_offsets(token_counts[segments.indices.to_numpy()])[
                first_segment_indices
            ]
        )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the offsets of separators that follow a visible character and are not the first or last byte of a text."""
    is_split = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_split[:-1] |= data == separator
    is_split[1:] &= data > ord(" ")
    is_split[offsets] = is_split[offsets - 1] = False
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    for width in (2, 3):
        preceding_bytes = sum(
            data[np.maximum(after_multibyte - 1 - i, 0)].astype(np.int64) << 8 * i
            for i in range(width)
        )
        is_split[
            after_multibyte[
                np.isin(
                    preceding_bytes,
                    [int.from_bytes(space) for space in _MULTIBYTE_SPACES],
                )
            ]
        ] = False
    return np.flatnonzero(is_split)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for the full text, and an ``over_limit`` flag for token counts above ``limit``.

    ``tokenizer_file`` is a local path on the driver. Null text is treated as empty and has no tokens. Existing columns
    with the same names are replaced. Rows are processed independently without a shuffle, so duplicate rows are
    preserved and empty input produces empty output.
    """
    counter = TokenCounter(tokenizer_file)

    def count_batch(texts: pa.Array) -> dict:
        n_tokens = counter.count(texts)
        return {
            "n_bytes": pc.binary_length(texts).cast("int64"),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }

    schema = "n_bytes bigint, n_tokens bigint, over_limit boolean"
    return with_arrow_columns(
        docs, count_batch, schema, to_valid_utf8("text"), batch_bytes=POOL_BYTES
    )
