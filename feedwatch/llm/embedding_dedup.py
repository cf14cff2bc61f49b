"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Identical vectors are deduplicated first. The signs of a vector's random projections determine its
bucket in each hash table, and the number of tables is chosen to meet the target recall. Buckets are
then compared tile by tile in two passes. The first uses only short sketches of additional sign bits
to find candidate vectors, which avoids shuffling all other vectors once per table. The second
computes exact cosine similarities between the candidates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from feedwatch.llm.batches import to_list_array, slice_by_size
from feedwatch.llm.steps import materialize_step
from feedwatch.llm.tiles import component_roots, compare_tiles
from feedwatch.llm.union_find import find, union
from feedwatch.operators.joins import skew_join

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
_CELLS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` keys of ``bits`` bits; ``slack`` caps the sketch Hamming distance."""

    tables: int
    bits: int
    slack: int
    seed: int

    @classmethod
    def planned(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_rows: int,
        seed: int,
    ) -> "SignHashing":
        """Choose parameters that find a pair at the threshold with probability >= ``recall``."""
        flip_prob = max(math.acos(threshold) / math.pi, 1e-9)
        miss_prob = (1 - recall) / 2
        bits = math.ceil(math.log2(max(2, num_vectors / bucket_rows)))
        tables = max(
            2, math.ceil(math.log(miss_prob) / math.log1p(-((1 - flip_prob) ** bits)))
        )
        distance_pmf = [
            math.comb(_SKETCH_BITS, k)
            * flip_prob**k
            * (1 - flip_prob) ** (_SKETCH_BITS - k)
            for k in range(_SKETCH_BITS)
        ]
        return cls(
            tables,
            bits,
            int(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_prob)),
            seed,
        )

    def signs(self, vectors: Column | str) -> Column:
        """Compute each vector's ``sketch`` and its bucket ``keys``, one per hash table."""

        def hash_batch(batch: pa.Array) -> pa.Array:
            dims = pc.list_value_length(batch).to_numpy()
            hashes = np.empty((len(batch), _SKETCH_WORDS + self.tables), np.int64)
            for dim in np.unique(dims):
                shape = dim, _SKETCH_BITS + self.tables * self.bits
                planes = np.random.RandomState(self.seed).standard_normal(shape)
                indices = np.flatnonzero(dims == dim)
                for chunk in slice_by_size(
                    np.full(len(indices), sum(shape)), _CELLS_PER_STEP
                ):
                    hashes[indices[chunk]] = self._packed(
                        _scale_vectors(batch.take(indices[chunk])) @ planes > 0
                    )
            fields = [
                to_list_array(matrix) for matrix in np.hsplit(hashes, [_SKETCH_WORDS])
            ]
            return pa.StructArray.from_arrays(fields, ["sketch", "keys"])

        return arrow_udf(hash_batch, "sketch array<bigint>, keys array<bigint>")(
            vectors
        )

    def _packed(self, sign_bits: np.ndarray) -> np.ndarray:
        sketch = np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
        bits_by_table = sign_bits[:, _SKETCH_BITS:].reshape(-1, self.tables, self.bits)
        return np.hstack([sketch, bits_by_table @ (1 << np.arange(self.bits))])


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    bucket_rows: int = 512,
    tile_rows: int = 1_024,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Candidate pairs are linked if their double-precision cosine similarity is at least
    ``threshold``. A pair at the threshold is found with probability ``recall``, more similar pairs
    with higher probability, and identical vectors always. ``n_links`` counts the other rows linked
    directly. ``component_id`` is the smallest id in the row's connected component, including its
    own, and the row with that id is marked ``kept``.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get
    identical results. A row with a null id is never marked ``kept``. Extra columns are ignored, and
    empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    hashed_vectors = vectors.select(
        "vec_id", "embedding", when(_is_valid_embedding(), digest).alias("digest")
    )
    distinct_vectors = materialize_step(
        hashed_vectors.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id"),
        )
        .toDF("digest", "embedding", "copies", "first_id")
        .withColumn("node", monotonically_increasing_id()),
        "vectors",
    )
    lsh = SignHashing.planned(
        distinct_vectors.count(), threshold, recall, bucket_rows, seed
    )
    neighbours = materialize_step(
        _find_neighbours(distinct_vectors, lsh, threshold, tile_rows), "neighbours"
    )

    forest = union(
        neighbours.select(col("node").alias("src"), col("leader").alias("dst"))
    )
    nodes = find(
        distinct_vectors.drop("embedding").withColumn("root", col("node")),
        "root",
        forest,
    )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    degrees = neighbours.groupBy("node").agg(F.sum("links").alias("links"))
    results = skew_join(nodes, component_ids, "root").join(degrees, "node", "left")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return skew_join(hashed_vectors, results, "digest", "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists("embedding", lambda x: x != 0)


def _find_neighbours(
    distinct_vectors: DataFrame, lsh: SignHashing, threshold: float, tile_rows: int
) -> DataFrame:
    """Return rows of a ``node``, a connected ``leader`` node, and a partial ``links`` count."""
    dim = size("embedding").alias("level")
    signatures = distinct_vectors.select(
        "node", dim, lsh.signs("embedding").alias("signs")
    )
    signatures = materialize_step(
        signatures.select("node", "level", "signs.*"), "signs"
    )
    buckets = transform("keys", lambda key, table_index: key * lsh.tables + table_index)
    sketch_matches = compare_tiles(
        signatures.select("node", "level", "sketch", explode(buckets).alias("bucket")),
        partial(_find_candidate_rows, slack=lsh.slack),
        "node bigint, bucket bigint",
        tile_rows,
    )
    candidates = (
        sketch_matches.groupBy("node")
        .agg(collect_set("bucket").alias("bucket"))
        .join(signatures.drop("sketch"), "node")
        .join(distinct_vectors.select("node", "embedding", "copies"), "node")
    )
    return compare_tiles(
        materialize_step(candidates, "candidates").withColumn(
            "bucket", explode("bucket")
        ),
        partial(_verify_links, threshold=threshold),
        "node bigint, leader bigint, links bigint",
        tile_rows,
    )


def _find_candidate_rows(
    left: pa.Table, right: pa.Table, slack: int
) -> dict[str, np.ndarray]:
    """Find rows whose sketch is within Hamming distance ``slack`` of one in the other tile."""
    left_sketches = _to_matrix(left["sketch"]).view(np.uint64)
    right_sketches = _to_matrix(right["sketch"]).view(np.uint64)
    distances = np.zeros((len(left_sketches), len(right_sketches)), np.uint16)
    for word in range(_SKETCH_WORDS):
        distances += np.bitwise_count(
            left_sketches[:, word, None] ^ right_sketches[:, word].copy()
        )
    is_candidate = distances <= slack
    if left is right:
        np.fill_diagonal(is_candidate, False)
    nodes = np.union1d(
        left["node"].filter(is_candidate.any(axis=1)),
        right["node"].filter(is_candidate.any(axis=0)),
    )
    return {"node": nodes, "bucket": np.full(len(nodes), left["bucket"][0].as_py())}


def _verify_links(
    left: pa.Table, right: pa.Table, threshold: float
) -> dict[str, np.ndarray]:
    """Compute link counts and component roots for two tiles using exact cosine similarity.

    Pairs that also collide in an earlier hash table are skipped to avoid double counting.
    """
    left_vectors = _scale_vectors(left["embedding"])
    right_vectors = _scale_vectors(right["embedding"])
    norms = np.sqrt(
        np.outer(
            (left_vectors * left_vectors).sum(axis=1),
            (right_vectors * right_vectors).sum(axis=1),
        )
    )
    is_linked = left_vectors @ right_vectors.T / norms >= threshold
    src, dst = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
    combined = left
    if left is not right:
        combined = pa.concat_tables([left, right])
        dst = dst + len(left)
    keys = _to_matrix(combined["keys"]).T
    for earlier_keys in keys[: left["bucket"][0].as_py() % len(keys)]:
        is_new = earlier_keys[src] != earlier_keys[dst]
        src, dst = src[is_new], dst[is_new]
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    degrees = np.zeros(len(combined), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    roots = nodes[component_roots(src, dst, len(combined))]
    return {
        "node": nodes[degrees > 0],
        "leader": roots[degrees > 0],
        "links": degrees[degrees > 0],
    }


def _scale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector, as float64, by a power of two so squares do not overflow or underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)
