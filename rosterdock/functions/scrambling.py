"""Format-preserving, one-to-one scrambling of letters and digits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Characters are substituted within the same alphabet so that names stay pronounceable.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü")
# Code points from this value up are treated as letters, except for those in the _PUNCTUATION range.
_FIRST_OTHER_LETTER = 0xC0
_PUNCTUATION = (0x2000, 0x3040)


def scramble(text: Column, seed: Column) -> Column:
    """Scramble letters and digits while preserving length, case, spaces and punctuation.

    Each character is shifted within its alphabet by a hash of the 64-bit ``seed`` and the preceding letters and digits.
    For a given seed, distinct inputs stay distinct, and inputs differing only in case or punctuation get the same
    substitutions. Spark has no built-in running hash over characters, so this uses NumPy on Arrow batches.
    """
    alphabets, first_other_letter, (symbols_start, symbols_end) = (
        ALPHABETS,
        _FIRST_OTHER_LETTER,
        _PUNCTUATION,
    )

    def mix64(bits: np.ndarray) -> np.ndarray:
        """Apply the SplitMix64 finalizer."""
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return bits ^ (bits >> np.uint64(31))

    def build_rotation_tables() -> tuple[np.ndarray, np.ndarray]:
        """Map each Latin-1 code to its alphabet, rotated to start at that code, and the alphabet size (0 if none)."""
        rotations = np.zeros((257, 32), np.uint32)
        sizes = np.zeros(257, np.uint64)
        for alphabet in (*alphabets, *map(str.upper, alphabets)):
            codes = [ord(character) for character in alphabet]
            for index, code in enumerate(codes):
                rotations[code, : len(codes)], sizes[code] = codes[index:] + codes[
                    :index
                ], len(codes)
        return rotations, sizes

    @pandas_udf("string")
    def scramble_udf(texts: pd.Series, seeds: pd.Series) -> pd.Series:
        filled = texts.fillna("")
        lengths = filled.str.len().to_numpy(np.int64)
        starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32)

        def exclusive_cumsum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.cumsum(values) - values
            return prefix_sums - prefix_sums[np.repeat(starts, lengths)]

        rotations, sizes = build_rotation_tables()
        lookup_index = np.minimum(codes, 256)
        alphabet_size = sizes[lookup_index]
        is_other_letter = (
            (alphabet_size == 0)
            & (codes >= first_other_letter)
            & ((codes < symbols_start) | (codes >= symbols_end))
        )
        is_alnum = ((alphabet_size > 0) | is_other_letter).astype(np.uint64)
        key = np.repeat(seeds.to_numpy(np.int64).view(np.uint64), lengths)
        casefolded = codes.astype(np.uint64) | np.uint64(0x20)
        shifts = mix64(
            key
            + exclusive_cumsum(
                is_alnum
                * mix64(
                    key ^ (exclusive_cumsum(is_alnum) << np.uint64(32)) ^ casefolded
                )
            )
        )
        shifted_codes = np.where(
            alphabet_size > 0,
            rotations[lookup_index, shifts % np.maximum(alphabet_size, 1)],
            codes,
        )
        # Letters from other scripts are substituted within their aligned block of 16 code points.
        shifted_codes = np.where(
            is_other_letter, codes ^ (shifts & np.uint64(15)), shifted_codes
        )
        joined = shifted_codes.astype(np.uint32).tobytes().decode("utf-32-le")
        results = [
            joined[start:end]
            for start, end in zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
        ]
        return pd.Series(results, index=texts.index, dtype=object).where(
            texts.notna(), None
        )

    return scramble_udf(text, seed)
