"""Character shingling, MinHash banding and Jaccard similarity using Spark built-in functions.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012), which hashes each shingle once
regardless of signature length. The hash range is split into bins, and each signature entry is the
minimum hash in one bin. Empty bins are filled from other bins by densification (Shrivastava, 2017).
The probability that two sets agree on an entry equals their Jaccard similarity.

Every function that takes a DataFrame requires the non-text columns to uniquely identify each row.
"""

import math
from collections.abc import Sequence
from hashlib import sha256
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedwatch.functions.evaluation import with_column_no_pushdown

SKETCH_WORDS = 24

_BLOCK_SHINGLES = 32
_CHAR_BYTES = 4
_MARKS_PER_CUT = 10
_QUICK_TRIES = 4
_ROUNDING = 1e-9


def with_shingles(
    rows: DataFrame,
    text_cols: Sequence[str],
    shingle_chars: int,
    hash_func: str = "xxhash64",
) -> DataFrame:
    """Replace each column in ``text_cols`` with an array of its shingle hashes.

    A shingle is ``shingle_chars`` consecutive code points, or the whole text if it is shorter.
    ``hash_func`` names the SQL hash function. The hashes are unordered and may contain duplicates.
    The other columns must form a unique key; no shuffle occurs if the input is partitioned by them.

    Spark interprets higher-order array functions rather than compiling them. To benefit from code
    generation, each text is split into blocks and the shingle expressions of a block are unrolled.
    """
    key_cols = [name for name in rows.columns if name not in text_cols]
    # Slicing UTF-8 requires a scan from the start, whereas UTF-32 allows random access.
    utf32_texts = array(*(encode(text, "UTF-32") for text in text_cols))
    width = shingle_chars * _CHAR_BYTES
    stride = _BLOCK_SHINGLES * _CHAR_BYTES

    def last_shingle_start(col_name: str) -> Column:
        return greatest(octet_length(col_name) - (width - 1), lit(1))

    starts = sequence(lit(1), last_shingle_start("wide"), lit(stride))
    block = substring("wide", col("start"), stride + width - _CHAR_BYTES)
    # Pad the last block of each text by repeating its last shingle.
    hash_exprs = ", ".join(
        f"{hash_func}(substring(block, if(last < {pos}, last, {pos}), {width}))"
        for pos in range(1, stride, _CHAR_BYTES)
    )
    agg_exprs = [
        flatten(collect_list(when(col("side") == side, col("hashes")))).alias(text)
        for side, text in enumerate(text_cols)
    ]
    return (
        rows.select(*key_cols, posexplode(utf32_texts).alias("side", "wide"))
        .withColumn("start", explode_outer(starts))
        .withColumn("block", coalesce(block, lit(b"")))
        .withColumn("last", last_shingle_start("block"))
        .withColumn("hashes", expr(f"array({hash_exprs})"))
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def with_similarity(
    rows: DataFrame, text: str, other: str, shingle_chars: int
) -> DataFrame:
    """Replace two text columns with the Jaccard ``similarity`` of their shingle sets."""
    similarity = F.size(array_intersect(text, other)) / F.size(array_union(text, other))
    hashed = with_shingles(rows, [text, other], shingle_chars)
    return with_column_no_pushdown(hashed, "similarity", similarity).drop(text, other)


def with_bands(
    rows: DataFrame, text: str, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Replace the ``text`` column with ``bands``, one hash per band of its MinHash signature."""
    num_bins = bands * band_rows
    # Sort each bin's lower bound in as a sentinel, so the value after it is the bin's minimum.
    sentinels = [math.ceil(2**32 * i / num_bins) - 2**31 for i in range(num_bins)]
    hashes = sort_array(concat(text, lit(sentinels)))

    # Search for each sentinel from the start of its group rather than the start of the array.
    groups = {
        f"tail_{i}": group for i, group in enumerate(batched(sentinels, _MARKS_PER_CUT))
    }
    tails = {
        tail: F.slice("sorted", _index_after(group[0], "sorted"), F.size("sorted"))
        for tail, group in groups.items()
    }
    successors = [
        get(tail, _index_after(sentinel, tail))
        for tail in groups
        for sentinel in groups[tail]
    ]
    min_cols = [f"least_{i}" for i in range(num_bins)]
    minima = [
        when(col(name) < limit, col(name))
        for name, limit in zip(min_cols, sentinels[1:])
    ]
    signature = [_densify_bin("minima", i, num_bins) for i in range(num_bins)]
    key_cols = [name for name in rows.columns if name != text]
    return (
        with_shingles(rows, [text], shingle_chars, "hash")
        .select(*key_cols, hashes.alias("sorted"))
        .withColumns(tails)
        .withColumns(dict(zip(min_cols, successors)))
        .withColumn("minima", array(*minima, min_cols[-1]))
        .select(*key_cols, band_hashes(signature, band_rows).alias("bands"))
    )


def band_hashes(signature: Sequence[Column], band_rows: int) -> Column:
    """Return an array with one hash per band of ``band_rows`` signature entries."""
    bands = enumerate(batched(signature, band_rows))
    return array(*(xxhash64(lit(i), *band) for i, band in bands))


def bin_probe_order(bin_index: int, size: int) -> list[int]:
    """Return the fixed pseudorandom order in which bins are probed to fill an empty bin."""
    return sorted(
        range(size), key=lambda other: sha256(f"{bin_index} {other}".encode()).digest()
    )


def _index_after(sentinel: int, array_col: str) -> Column:
    return array_position(array_col, sentinel).cast("int")


def _densify_bin(minima: str, bin_index: int, size: int) -> Column:
    """Return a bin's minimum hash, or that of the first non-empty bin in ``bin_probe_order``."""
    probe_order = bin_probe_order(bin_index, size)
    unrolled_probes = [get(minima, i) for i in [bin_index, *probe_order[:_QUICK_TRIES]]]
    remaining_bins = from_json(lit(str(probe_order[_QUICK_TRIES:])), "array<int>")
    fallbacks = array_compact(transform(remaining_bins, lambda i: get(minima, i)))
    return coalesce(*unrolled_probes, get(fallbacks, 0))


def parity_sketches(texts: DataFrame, shingle_chars: int) -> DataFrame:
    """Return the shingle set ``size`` and parity ``sketch`` for the ``text`` of each ``node``.

    Each shingle flips one bit of the sketch. Shared shingles cancel out, so the Hamming distance
    between two sketches is at most the size of the sets' symmetric difference.
    """
    shingle = col("shingle")
    word_index = pmod(shiftright(shingle, 6), SKETCH_WORDS)
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), shingle.bitwiseAND(63).cast("int")
    )
    words = map_from_entries(collect_list(struct("word", "bits")))
    word_indices = sequence(lit(0), lit(SKETCH_WORDS - 1))
    sketch = transform(word_indices, lambda i: coalesce(col("words")[i], lit(0)))
    return (
        with_shingles(texts.select("node", "text"), ["text"], shingle_chars)
        .select("node", explode_outer(array_distinct("text")).alias("shingle"))
        .groupBy("node", word_index.alias("word"))
        .agg(bit_xor(bit).alias("bits"), count("*").alias("size"))
        .groupBy("node")
        .agg(F.sum("size").alias("size"), words.alias("words"))
        .select("node", "size", sketch.alias("sketch"))
    )


def jaccard_upper_bound(
    total_size: Column, sketch: Column, other_sketch: Column
) -> Column:
    """Return an upper bound on Jaccard similarity from two sets' summed sizes and sketches."""
    hamming_distances = [
        bit_count(get(sketch, i).bitwiseXOR(get(other_sketch, i)))
        for i in range(SKETCH_WORDS)
    ]
    return 2 * total_size / sum(hamming_distances, total_size) - 1 + _ROUNDING
