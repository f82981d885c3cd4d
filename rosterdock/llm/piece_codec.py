"""Encode and decode text with a SentencePiece BPE model, using seeded BPE-dropout.

Each text starts as a sequence of characters. A priority queue holds the adjacent pairs that form a piece, and the
highest-scoring pair is merged next, leftmost first on ties. With dropout (Provilkov, Emelianenko and Voita, ACL 2020),
a dequeued merge may be skipped based on a hash of the seed, the row key, its position and the resulting piece. A given
seed therefore produces the same segmentation on any cluster, and the segmentations from different seeds all decode to
the same text.

No merge can span two characters that are never adjacent in any piece. Texts are split at these boundaries into roughly
word-sized segments, and merging is vectorized across all segments of the same length, one per matrix column.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rosterdock.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    to_valid_utf8,
    bytes_to_texts,
    texts_to_bytes,
    with_arrow_columns,
)
from rosterdock.llm.words import splitmix64_finalize

DROPOUT = 0.1
BATCH_BYTES = 2**20
SPACE_MARK = "▁"

# Vectorized merging takes one matrix pass per character, so longer segments use a heap, which yields the same pieces.
_MAX_MATRIX_LENGTH = 62
_NUM_POSITIONS = _MAX_MATRIX_LENGTH + 2
_NO_MERGE_RANK = 2**31 // _NUM_POSITIONS - 1
_REMOVED = -1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model stored as lookup arrays. The id ``size`` represents an out-of-vocabulary character."""

    size: int
    spellings: pa.Array
    byte_ids: np.ndarray
    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no normalization. Raise ``ValueError`` for any other model."""
        processor = SentencePieceProcessor(model_file=path)
        vocab_size = processor.get_piece_size()
        vocab = {}
        piece_bytes = [b""] * (vocab_size + 1)
        byte_ids = np.full(256, _REMOVED, np.int32)
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(vocab_size)))
        ):
            if processor.is_byte(piece_id):
                piece_bytes[piece_id], byte_ids[int(piece[1:-1], 16)] = (
                    bytes.fromhex(piece[3:-1]),
                    piece_id,
                )
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                text = piece.replace(SPACE_MARK, " ")
                piece_bytes[piece_id], vocab[text] = text.encode(), piece_id
        char_ids = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        splits = [
            (text[:i], text[i:], piece_id)
            for text, piece_id in vocab.items()
            for i in range(1, len(text))
        ]
        merges = {
            vocab[a] * (vocab_size + 1) + vocab[b]: piece_id
            for a, b, piece_id in splits
            if a in vocab and b in vocab
        }
        bigrams = {
            vocab[a[-1]] * (vocab_size + 1) + vocab[b[0]]
            for a, b, _ in splits
            if a[-1] in vocab and b[0] in vocab
        }
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        # A failed index lookup returns -1, which selects the sentinel at the end of the corresponding array.
        model = cls(
            vocab_size,
            pa.array(piece_bytes, pa.large_binary()),
            byte_ids,
            pd.Index(list(char_ids), dtype=np.uint32),
            np.array([*char_ids.values(), vocab_size], np.int32),
            pd.Index(sorted(bigrams), dtype=np.int64),
            pd.Index(list(merges), dtype=np.int64),
            np.array([*merges.values(), vocab_size], np.int32),
            np.append(ranks, _NO_MERGE_RANK).astype(np.int32),
        )
        test_text = " Unbelievably,  thetokenizer keeps\tＡ ﬁne é\n2024 "
        if byte_ids.min() < 0 or model.encode(pa.array([test_text]), np.zeros(1), 0)[
            0
        ].as_py() != processor.encode(test_text):
            raise ValueError(
                f"{path} is no merge-type model with byte fallback and without normalization."
            )
        return model

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids, skipping merges with probability ``dropout``, seeded by the text's key."""
        prefixed_texts = [text and f" {text}" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        symbols = self.character_ids[self.characters.get_indexer(code_points)]
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = (
            self.neighbours.get_indexer(self._pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        starts, lengths = bounds[:-1], np.diff(bounds)
        # Each character's dropout seed is the hash of its text's key plus its position in that text.
        text_seeds = splitmix64_finalize(keys.astype(np.uint64)) - offsets[:-1].astype(
            np.uint64
        )
        segment_seeds = np.repeat(
            text_seeds, np.diff(np.searchsorted(bounds, offsets))
        ) + starts.astype(np.uint64)
        for length in np.unique(lengths[lengths > 1]).tolist():
            segment_indices = np.flatnonzero(lengths == length)
            positions = starts[segment_indices] + np.arange(length)[:, None]
            merge = (
                self._merge_side_by_side
                if length <= _MAX_MATRIX_LENGTH
                else self._merge_in_turn
            )
            symbols[positions] = merge(
                symbols[positions], segment_seeds[segment_indices], int(dropout * 2**53)
            )
        return self._with_byte_fallback(symbols, code_points, offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, removing the prefix space. Special and invalid ids are ignored."""
        flat_ids = ids.flatten().fill_null(_REMOVED).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)
        )
        data, piece_offsets = texts_to_bytes(piece_bytes)
        offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_spaces = text_starts[data[text_starts] == ord(" ")]
        return bytes_to_texts(
            np.delete(data, prefix_spaces),
            offsets - np.searchsorted(prefix_spaces, offsets),
        ).cast(pa.binary())

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.size + 1) + right

    def _merge_side_by_side(
        self, segments: np.ndarray, segment_seeds: np.ndarray, cutoff: int
    ) -> np.ndarray:
        """Apply BPE merges to all segments at once, one segment per column.

        A merged piece is stored at the position of its first character, and its other positions become ``_REMOVED``.
        """
        length, n = segments.shape
        # Pad the top and bottom with sentinel rows that never merge, then flatten in row-major order.
        symbols = np.pad(segments, ((1, 1), (0, 0)), constant_values=self.size).ravel()
        prev_pos = np.arange(-n, len(symbols) - n)
        next_pos = np.arange(n, len(symbols) + n)
        priorities = np.full(len(symbols), _NO_MERGE_RANK * _NUM_POSITIONS, np.int32)
        merged_ids = np.empty_like(symbols)
        rows = np.repeat(np.arange(length + 2, dtype=np.int32), n)

        def enqueue_merges(left: np.ndarray | slice, right: np.ndarray | slice) -> None:
            pair_indices = self.pairs.get_indexer(
                self._pair_keys(symbols[left], symbols[right])
            )
            priorities[left], merged_ids[left] = (
                self.ranks[pair_indices] * _NUM_POSITIONS + rows[left],
                self.merged[pair_indices],
            )

        enqueue_merges(slice(n, length * n), slice(2 * n, (length + 1) * n))
        while len(
            columns := np.flatnonzero(
                (best := priorities.reshape(-1, n).min(axis=0))
                < _NO_MERGE_RANK * _NUM_POSITIONS
            )
        ):
            row = best[columns] & (_NUM_POSITIONS - 1)
            left = row * np.int64(n) + columns
            priorities[left] = _NO_MERGE_RANK * _NUM_POSITIONS
            left = left[
                _dropout_hashes(
                    segment_seeds[columns] + (row - 1).astype(np.uint64),
                    merged_ids[left],
                )
                >= cutoff
            ]
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                merged_ids[left],
                _REMOVED,
                _NO_MERGE_RANK * _NUM_POSITIONS,
            )
            successor = next_pos[right]
            next_pos[left], prev_pos[successor] = successor, left
            enqueue_merges(prev_pos[left], left)
            enqueue_merges(left, successor)
        return symbols.reshape(-1, n)[1:-1]

    def _merge_in_turn(
        self, segments: np.ndarray, segment_seeds: np.ndarray, cutoff: int
    ) -> np.ndarray:
        """Apply the same merges as ``_merge_side_by_side``, one segment at a time, using a heap."""

        def enqueue_merge(left: int, right: int) -> None:
            if (key := symbols[left] * (self.size + 1) + symbols[right]) in self.pairs:
                pair_index = self.pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (
                        int(self.ranks[pair_index]),
                        left,
                        right,
                        symbols[right],
                        int(self.merged[pair_index]),
                    ),
                )

        for segment, segment_seed in zip(segments.T, segment_seeds):
            symbols, heap = [self.size, *segment.tolist(), self.size], []
            prev_pos = list(range(-1, len(segment) + 1))
            next_pos = list(range(1, len(segment) + 3))
            for left in range(1, len(segment)):
                enqueue_merge(left, left + 1)
            while heap:
                _, left, right, expected_right_id, merged_id = heapq.heappop(heap)
                if symbols[left] == _REMOVED or symbols[right] != expected_right_id:
                    continue
                with np.errstate(over="ignore"):
                    if (
                        _dropout_hashes(segment_seed + (left - 1), np.int32(merged_id))
                        < cutoff
                    ):
                        continue
                symbols[left], symbols[right] = merged_id, _REMOVED
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_merge(prev_pos[left], left)
                enqueue_merge(left, next_pos[left])
            segment[:] = symbols[1:-1]
        return segments

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Group the remaining piece ids by text, replacing out-of-vocabulary characters with their UTF-8 byte ids."""
        piece_positions = np.flatnonzero(symbols != _REMOVED)
        unknown_chars = code_points[symbols == self.size]
        token_counts = np.ones(len(piece_positions), np.int64)
        token_counts[symbols[piece_positions] == self.size] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(symbols[piece_positions], token_counts)
        ids[ids == self.size] = self.byte_ids[
            np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return build_list_array(
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(piece_positions, offsets)],
        )


def _dropout_hashes(position_seeds: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
    """Compute a deterministic 53-bit hash for each merge from its position seed and resulting piece id."""
    return (
        splitmix64_finalize(position_seeds + (piece_ids.astype(np.uint64) << 40)) >> 11
    )


def encode(
    docs: DataFrame,
    model_path: str,
    dropout: float = DROPOUT,
    seed: int = 0,
    key: str | Column = "doc_id",
) -> DataFrame:
    """Tokenize each row's full text, adding ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to it).

    Without dropout, the ids match the SentencePiece library's, except that a literal ``▁`` is encoded as bytes
    so that it does not decode to a space. Null or empty texts produce no ids. Rows with the same text and ``key``,
    even a null key, get the same segmentation. Existing columns with the same names are replaced, and empty input
    returns an empty DataFrame. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout has to lie between 0 and 1.")
    model = PieceModel.load(model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> dict:
        ids = model.encode(texts, keys.to_numpy(), dropout)
        round_trip_ok = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return {
            "ids": ids,
            "n_tokens": pc.list_value_length(ids).cast("int64"),
            "round_trip": round_trip_ok,
        }

    schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    keys = xxhash64(lit(seed), key)
    return with_arrow_columns(
        docs, encode_batch, schema, to_valid_utf8("text"), keys, batch_bytes=BATCH_BYTES
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. Null or empty ids produce an empty string.

    Control pieces and out-of-vocabulary ids are ignored, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel.load(model_path)

    @arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("text", to_valid_utf8(to_bytes("ids")))
