"""NumPy implementations of the ``minhash`` bands, similarities and sketches for Python workers.

Spark's built-in functions copy each shingle and sort all hashes of a text. This module hashes the
shingles of a whole batch at once and builds signatures without sorting. The bands are identical.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from feedwatch.llm.batches import code_points, to_list_array, offsets, map_text_batches
from feedwatch.llm.minhash import SKETCH_WORDS, band_hashes, bin_probe_order

# MurmurHash3 constants and the seed used by Spark's ``hash``.
_SEED = 42
_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_STEP = 0xE6546B64
_FINAL_1, _FINAL_2 = 0x85EBCA6B, 0xC2B2AE35
# 2**64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_SLICE_BYTES = 1 << 16


def with_bands(
    rows: DataFrame, text: str, shingle_size: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Replace the ``text`` column with its LSH ``bands``. Texts must be non-empty."""
    num_bins = bands * rows_per_band
    probe_orders = np.array([bin_probe_order(i, num_bins) for i in range(num_bins)])

    def compute_signatures(texts: pa.Array) -> pa.Array:
        text_indices, hashes = _shingle_hashes(texts, shingle_size, _murmur)
        shifted = (hashes ^ np.uint32(2**31)).astype(np.int64)
        minima = np.full((len(texts), num_bins), 2**32)
        np.minimum.at(
            minima.reshape(-1),
            text_indices * num_bins + (shifted * num_bins >> 32),
            shifted,
        )
        sparse_rows, empty_bins = np.nonzero(minima == 2**32)
        candidates = minima[sparse_rows[:, None], probe_orders[empty_bins]]
        minima[sparse_rows, empty_bins] = candidates[
            np.arange(len(empty_bins)), (candidates < 2**32).argmax(axis=1)
        ]
        return to_list_array((minima - 2**31).astype(np.int32))

    signature = map_text_batches(
        compute_signatures, "array<int>", text, slice_bytes=_SLICE_BYTES
    )
    min_hashes = [get("signature", i) for i in range(num_bins)]
    signatures_df = rows.withColumn("signature", signature)
    return signatures_df.withColumn(
        "bands", band_hashes(min_hashes, rows_per_band)
    ).drop(text, "signature")


def with_similarity(
    rows: DataFrame, text: str, other_text: str, shingle_size: int
) -> DataFrame:
    """Replace two non-empty text columns with the Jaccard ``similarity`` of their shingle sets."""

    def compute_jaccard(*text_arrays: pa.Array) -> pa.Array:
        sets = [_shingle_sets(texts, shingle_size) for texts in text_arrays]
        sets.append(_sorted_unique(np.concatenate(sets), kind="stable"))
        left_size, right_size, union_size = (
            np.bincount(_text_indices(keys, len(text_arrays[0]))) for keys in sets
        )
        return pa.array((left_size + right_size - union_size) / union_size)

    similarity = map_text_batches(compute_jaccard, "double", text, other_text)
    return rows.withColumn("similarity", similarity).drop(text, other_text)


def parity_sketches(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``node``'s shingle set ``size`` and ``sketch``. ``text`` must be non-empty."""
    sketch_bits = 64 * SKETCH_WORDS

    def compute_sketches(texts: pa.Array) -> pa.Array:
        keys = _shingle_sets(texts, shingle_size)
        text_indices = _text_indices(keys, len(texts))
        # Use only the upper 32 bits of the hash, which do not depend on the batch size.
        word_indices, bit_indices = np.divmod(
            (keys << len(texts).bit_length() >> 32) % sketch_bits, 64
        )
        sketches = np.zeros(len(texts) * SKETCH_WORDS, np.uint64)
        np.bitwise_xor.at(
            sketches,
            text_indices * SKETCH_WORDS + word_indices.view(np.int64),
            1 << bit_indices,
        )
        fields = [
            np.bincount(text_indices),
            to_list_array(sketches.view(np.int64).reshape(len(texts), -1)),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "sketch"])

    summary = map_text_batches(
        compute_sketches, "size bigint, sketch array<bigint>", "text"
    )
    return texts_df.select("node", summary.alias("summary")).select("node", "summary.*")


def _shingle_hashes(
    texts: pa.Array, shingle_size: int, hash_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and the hash of its code points, using ``hash_fn``."""
    points, lengths = code_points(texts)
    hashes = hash_fn(points, shingle_size)
    text_offsets = offsets(lengths)
    for width in np.unique(lengths[lengths < shingle_size]).tolist():
        starts = text_offsets[:-1][lengths == width]
        hashes[starts] = hash_fn(
            points[starts[:, None] + np.arange(width)].ravel(), width
        )[::width]
    shingle_counts = np.maximum(lengths - shingle_size + 1, 1)
    run_lengths = np.column_stack([shingle_counts, lengths - shingle_counts]).ravel()
    is_shingle_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return np.repeat(np.arange(len(texts)), shingle_counts), hashes[is_shingle_start]


def _murmur(points: np.ndarray, width: int) -> np.ndarray:
    """Compute Spark's ``hash`` of the ``width`` UTF-32 code points starting at each position."""
    blocks = _rotate_left(points.byteswap() * _C1, 15) * _C2
    state = np.full(len(points), _SEED, np.uint32)
    for offset in range(min(width, len(points))):
        state[: len(points) - offset] ^= blocks[offset:]
        state = _rotate_left(state, 13) * 5 + _STEP
    state ^= 4 * width
    state = (state ^ state >> 16) * _FINAL_1
    state = (state ^ state >> 13) * _FINAL_2
    return state ^ state >> 16


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 32 - bits


def _hash64(points: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` code points starting at each position."""
    state = np.full(len(points), _HASH_MULTIPLIER, np.uint64)
    for offset in range(min(width, len(points))):
        state[: len(points) - offset] += points[offset:]
        state ^= state >> 32
        state *= _HASH_MULTIPLIER
    return state


def _shingle_sets(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return sorted, distinct keys that pack the text index (high bits) with the shingle hash."""
    text_indices, hashes = _shingle_hashes(texts, shingle_size, _hash64)
    index_bits = len(texts).bit_length()
    return _sorted_unique(
        text_indices.view(np.uint64) << 64 - index_bits | hashes >> index_bits
    )


def _text_indices(keys: np.ndarray, num_texts: int) -> np.ndarray:
    return (keys >> 64 - num_texts.bit_length()).view(np.int64)


def _sorted_unique(keys: np.ndarray, kind: str | None = None) -> np.ndarray:
    keys.sort(kind=kind)
    return keys[np.append(True, keys[1:] != keys[:-1])]
