"""Count each text's private shingles (found in no other text), shuffling about six bytes per corpus shingle.

Shingles are deduplicated within each batch, so a passage repeated in millions of texts does not create a hot key. They
are shuffled in packed blocks, one per batch and hash bucket. Each entry holds 32 more hash bits and, if exactly one
text in the batch contains the shingle, that text's index. Each bucket returns the indices for hashes that occur once.

The counts are lower bounds. A collision between truncated hashes makes a shingle look shared. So does a retried task
that produces different batches, because batches are identified by a content hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rosterdock.llm.batches import (
    slice_by_bytes,
    limit_arrow_batch_size,
    offsets_to_parent_indices,
    bytes_to_texts,
    texts_to_bytes,
)
from rosterdock.llm.words import shingle_sets

BUCKET_SHINGLES = 1_000_000
# Given the per-row overhead, this keeps a batch's text indices within 16 bits.
BATCH_BYTES = 4 * 2**20
_MULTIPLE_OWNERS = 2**16 - 1
_DIGEST_BYTES = 16


def hash_shingle_sets(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit digest of each set from ``shingle_sets``, used to identify identical sets."""
    return [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]


def count_private_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return the shingle set ``digest`` of each ``text`` and ``n_private``, a lower bound on its private shingle count.

    ``total_shingles`` is the approximate sum of all set sizes and is only used to choose the number of buckets.
    """
    n_buckets = max(
        -(-total_shingles // BUCKET_SHINGLES),
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                yield _build_bucket_blocks(batch["text"][row_slice], width, n_buckets)

    limit_arrow_batch_size(texts.sparkSession)
    return (
        texts.select("text")
        .mapInArrow(
            emit_blocks,
            "bucket bigint, batch binary, hashes binary, holders binary, digests binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_sole_owners, "batch binary, holders binary, digests binary")
        .groupBy("batch")
        .applyInArrow(_count_by_text, "digest binary, n_private bigint")
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return bytes_to_texts(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def _unpack(blocks: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts_to_bytes(blocks.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _build_bucket_blocks(texts: pa.Array, width: int, n_buckets: int) -> pa.RecordBatch:
    """Build one block per non-empty bucket, plus a final block containing only the digests of the batch's texts."""
    hashes, offsets = shingle_sets(texts, width)
    digests = b"".join(hash_shingle_sets(hashes, offsets))
    order = np.argsort(hashes)
    hashes = hashes[order]
    owners = offsets_to_parent_indices(offsets).astype(np.uint16)[order]
    duplicates = np.flatnonzero(hashes[1:] == hashes[:-1])
    owners[duplicates] = _MULTIPLE_OWNERS
    hashes = np.delete(hashes, duplicates + 1)
    owners = np.delete(owners, duplicates + 1)
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    block_offsets = np.append(starts, [len(hashes)] * 2)
    batch_hash = xxhash.xxh3_128(digests)
    columns = {
        "bucket": np.append(buckets[starts], batch_hash.intdigest() % n_buckets),
        "batch": pa.array([batch_hash.digest()] * (len(starts) + 1)),
        "hashes": _pack(hashes.astype(np.uint32), block_offsets),
        "holders": _pack(owners, block_offsets),
        "digests": pa.array([b""] * len(starts) + [digests]),
    }
    return pa.record_batch(columns)


def _find_sole_owners(bucket: pa.Table) -> pa.Table:
    (hashes, offsets), (owners, _) = _unpack(bucket["hashes"], np.uint32), _unpack(
        bucket["holders"], np.uint16
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_private = owners != _MULTIPLE_OWNERS
    is_private[order[duplicates]] = is_private[order[duplicates + 1]] = False
    private_indices = np.flatnonzero(is_private)
    packed = _pack(owners[private_indices], np.searchsorted(private_indices, offsets))
    return pa.table(
        {"batch": bucket["batch"], "holders": packed, "digests": bucket["digests"]}
    )


def _count_by_text(batch: pa.Table) -> pa.Table:
    # Batches with identical content have the same batch hash and share all their shingles.
    digests = np.frombuffer(max(batch["digests"].to_pylist()), np.uint8)
    n_texts = len(digests) // _DIGEST_BYTES
    counts = np.bincount(_unpack(batch["holders"], np.uint16)[0], minlength=n_texts)[
        :n_texts
    ]
    return pa.table(
        {
            "digest": _pack(digests, np.arange(n_texts + 1) * _DIGEST_BYTES),
            "n_private": counts,
        }
    )
