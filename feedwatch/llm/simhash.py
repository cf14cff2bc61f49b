"""Near-duplicate document detection using SimHash (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared exhaustively by
Hamming distance (XOR and popcount), unless their popcounts differ by more than the radius.

That alone is quadratic in corpus size, so fingerprints are first partitioned into fixed-size shards
and tiled per shard. No matches are lost: if the bits are split into ``radius + 1`` bands, two
fingerprints within the radius match on at least one band, and sharding is repeated for each band.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
)

from feedwatch.llm.batches import map_text_batches
from feedwatch.llm.documents import document_key, key_documents
from feedwatch.llm.steps import materialize_step
from feedwatch.llm.tiles import component_roots, compare_tiles
from feedwatch.llm.union_find import find, union
from feedwatch.operators.joins import skew_join

_BITS = 64
_HASH_SEED = 42
# Number of distances computed per step, sized to fit in the CPU cache.
_CELLS_PER_STEP = 1 << 16


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a ``bigint``: the bits set in over half of the shingle XXH64s.

    ASCII letters are lowercased, words are joined by one space, and duplicate shingles all count.
    A text shorter than ``shingle_words`` is one shingle; a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(compute_fingerprints, "bigint", text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_rows: int = 65_536,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and near-duplicate component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``keeper`` is the key
    of the connected component's canonical document, and ``component_id`` is that document's id.
    The canonical document has the smallest id, with nulls last and ties broken by text hash. Null
    and blank texts are duplicates of each other. Duplicate rows get identical results, other
    columns are ignored, and empty input returns no rows. Shard and tile sizes only affect the work
    per task, not the result.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must be from 0 to {_BITS - 1}")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize_step(
        docs.select(document_key().alias("key"), fingerprint), "simhashes"
    )
    nodes_df = materialize_step(
        fingerprints_df.select(col("fingerprint").alias("node")).distinct(), "simhashes"
    )
    num_shards = max(1, math.ceil(nodes_df.count() / shard_rows))
    popcount = bit_count("node")
    shard_id = explode(_shard_ids(radius, num_shards))
    sharded_df = nodes_df.select(
        "node", popcount.alias("level"), shard_id.alias("bucket")
    )
    edges_df = compare_tiles(
        sharded_df,
        partial(_links_within_radius, radius=radius),
        "src bigint, dst bigint",
        tile_rows,
        radius,
    )
    components_df = find(
        fingerprints_df.withColumn("root", col("fingerprint")), "root", union(edges_df)
    )
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_df = components_df.groupBy("root").agg(canonical_key.alias("keeper"))
    return skew_join(components_df, canonical_df, "root").select(
        "key",
        "key.doc_id",
        "fingerprint",
        "keeper",
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one canonical row per component from ``simhash_components``, preserving all columns."""
    components_df = simhash_components(docs, shingle_words, radius)
    canonical_df = (
        components_df.filter(col("key") == col("keeper")).select("key").distinct()
    )
    return (
        key_documents(docs)
        .dropDuplicates(["key"])
        .join(canonical_df, "key", "left_semi")
        .select("row.*")
    )


def _shard_ids(radius: int, num_shards: int) -> Column:
    """Return a fingerprint's shard id for each band. Shard ids are unique across bands."""
    num_bands, shard_ids = radius + 1, []
    for band in range(num_bands):
        mask = np.uint64(sum(1 << bit for bit in range(band, _BITS, num_bands))).astype(
            np.int64
        )
        band_bits = col("node").bitwiseAND(lit(int(mask)))
        shard_ids.append(
            pmod(F.hash(band_bits), num_shards).cast("bigint") + band * num_shards
        )
    return array(*shard_ids)


def _links_within_radius(
    left: pa.Table, right: pa.Table, radius: int
) -> dict[str, np.ndarray]:
    """Return node-to-root edges with the same connected components as all pairs within radius."""
    left_hashes, right_hashes = (
        tile["node"].to_numpy().view(np.uint64) for tile in (left, right)
    )
    chunk_size = max(1, _CELLS_PER_STEP // len(right_hashes))
    matches = []
    for start in range(0, len(left_hashes), chunk_size):
        distances = np.bitwise_count(
            left_hashes[start : start + chunk_size, None] ^ right_hashes
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right_hashes))
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right_hashes))
    nodes = np.concatenate([left_hashes, right_hashes]).view(np.int64)
    roots = nodes[
        component_roots(left_indices, right_indices + len(left_hashes), len(nodes))
    ]
    return {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
