"""Word tokenization and shingling for batches of texts. Words are delimited by the six ASCII whitespace characters.

Shingles are compared by 64-bit hash. For two texts of a million words each, the probability of a hash collision
between their shingles is one in eighteen million.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rosterdock.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


class TextSegments(NamedTuple):
    """Dictionary-encoded segments in text order. ``codes`` index into ``distinct``, and ``owners`` into the texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, segment_lists: pa.Array) -> TextSegments:
        """Encode one list of strings per text, dropping empty and whitespace-only strings."""
        encoded = pc.dictionary_encode(segment_lists.flatten())
        codes = encoded.indices.to_numpy()
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )[codes]
        return cls(
            encoded.dictionary,
            codes[is_nonblank],
            pc.list_parent_indices(segment_lists).to_numpy()[is_nonblank],
        )


def split_words(texts: pa.Array) -> TextSegments:
    return TextSegments.of(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by window start."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for shift in range(width):
        hashes = splitmix64_finalize(hashes + values[shift : shift + n_windows])
    return hashes


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle of all its words, and
    a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that windows never cross into the next text and short texts still fill one window.
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * (width - 1)] = hash_strings(
        words.distinct
    )[words.codes]
    windows = window_hashes(padded, width)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes_per_text = [
        np.sort(windows[start : start + n])
        for start, n in zip(starts.tolist(), n_windows.tolist())
    ]
    hashes = np.concatenate([windows[:0], *hashes_per_text])
    offsets = lengths_to_offsets(n_windows)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
