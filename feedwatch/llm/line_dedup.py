"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are merged, and the distinct lines are bucketed by the MinHash bands of their
character shingles. Two lines in a bucket match if their exact Jaccard similarity meets the
threshold. Matches form clusters (connected components), and the earliest line of each is kept.

The clusters are the same as for an all-pairs comparison within each bucket, but few pairs are
compared. First, each line is verified against the most frequent line in its bucket, which clusters
a group of near duplicates with one comparison per line. Only lines left outside a bucket's largest
cluster are then compared with its other lines, using a tiled join and a cheap upper-bound filter
that has no false negatives.
"""

from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedwatch.functions.evaluation import let, with_column_no_pushdown
from feedwatch.llm import minhash, minhash_arrays
from feedwatch.llm.documents import document_key, key_documents, sanitize_text
from feedwatch.llm.steps import repartition_for_compute, materialize_step
from feedwatch.llm.union_find import find, union
from feedwatch.operators.joins import skew_join


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH settings for finding near-duplicate lines.

    A pair with similarity ``s`` shares a bucket with probability about ``1 - (1 - s**band_rows) **
    bands``. With the defaults, that is 99.5% at the threshold and 99.998% at 0.9.

    Everything runs as built-in functions in the JVM, unless ``in_numpy`` moves shingle hashing to
    Python workers. That gives the same result with less CPU time and less shuffled text.
    """

    threshold: float = 0.8
    shingle_chars: int = 9
    bands: int = 10
    band_rows: int = 4
    tile_rows: int = 1_024
    in_numpy: bool = False

    @property
    def hashing(self) -> ModuleType:
        """The module that computes bands, similarities and sketches."""
        return minhash_arrays if self.in_numpy else minhash


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate the lines of ``text`` across the corpus, keeping the first line of each cluster.

    All rows and columns are preserved. Lines are split on line feeds and ordered by document ID,
    then line number. Null IDs sort last, and documents that share an ID are ordered by text hash.
    Blank lines are always kept, so null or blank texts are unchanged; other texts may become empty.
    Rows with the same ID and text count as one document and get the same result. Empty input
    returns no rows.

    Adds a ``lines_removed`` column, replacing any existing column of that name.
    """
    distinct_lines = materialize_step(
        _distinct_lines(docs, config), "lines", unique_values=True
    )
    positions = distinct_lines.select(
        "place", lit(False).alias("is_outdone")
    ).unionByName(
        _find_near_duplicate_lines(docs, distinct_lines, config).withColumn(
            "is_outdone", lit(True)
        )
    )
    line_index = col("place.number")
    duplicate_indices = collect_list(when(col("is_outdone"), line_index))
    retained_indices = array_except(collect_list(line_index), duplicate_indices)
    retained_by_doc = positions.groupBy("place.key").agg(
        retained_indices.alias("firsts")
    )

    # Evaluate once; a downstream filter on the new text would otherwise rebuild it for every line.
    rebuilt = let(_split_lines(col("row.text")), _rebuild_document)
    joined = skew_join(key_documents(docs), retained_by_doc, "key", "left")
    return with_column_no_pushdown(joined, "rebuilt", rebuilt).select("rebuilt.*")


def _rebuild_document(lines: Column) -> Column:
    indices = sequence(lit(0), size(lines) - 1)
    blank_indices = F.filter(indices, lambda i: ~_has_content(get(lines, i)))

    def build_row(retained_indices: Column) -> Column:
        text = array_join(transform(retained_indices, lambda i: get(lines, i)), "\n")
        num_removed = coalesce(size(lines) - size(retained_indices), lit(0)).cast(
            "bigint"
        )
        return (
            col("row").withField("text", text).withField("lines_removed", num_removed)
        )

    return let(
        sort_array(concat(coalesce("firsts", array()), blank_indices)), build_row
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _has_content(line: Column) -> Column:
    # Checking the first character short-circuits most lines, avoiding the copy the regex needs.
    return (F.ascii(line) > ord(" ")) | line.rlike(r"[^\x20\x09-\x0D]")


def _distinct_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each distinct line's first ``place``, ``bands`` and ``node`` ID (lower if frequent)."""
    position = struct(isnull("key.doc_id").alias("is_unnamed"), "key", "number")
    hash_halves = [
        xxhash64(lit(half), "line").alias(half) for half in ("upper", "lower")
    ]
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select(
            "key", posexplode(_split_lines(sanitize_text())).alias("number", "line")
        )
        .filter(_has_content(col("line")))
        .select(*hash_halves, position.alias("place"), "line")
    )
    lsh_params = config.shingle_chars, config.bands, config.band_rows
    rarity = greatest(15 - floor(log2("copies")), lit(0))
    node_id = shiftleft(rarity, 59) + monotonically_increasing_id()
    if config.in_numpy:
        distinct_lines = _merge_exact_duplicates(
            minhash_arrays.with_bands(lines, "line", *lsh_params), "bands"
        )
    else:
        # The JVM implementation groups hashes by line, which needs no shuffle after the merge.
        distinct_lines = minhash.with_bands(
            _merge_exact_duplicates(lines, "line"), "line", *lsh_params
        )
    return distinct_lines.select(node_id.alias("node"), "place", "bands")


def _merge_exact_duplicates(lines: DataFrame, value_col: str) -> DataFrame:
    """Return one row per distinct line: its first ``place``, ``value_col`` and ``copies`` count."""
    return lines.groupBy("upper", "lower").agg(
        F.min("place").alias("place"),
        first(value_col).alias(value_col),
        count("*").alias("copies"),
    )


def _find_near_duplicate_lines(
    docs: DataFrame, distinct_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``place`` of each distinct line that shares a cluster with an earlier line."""
    banded = distinct_lines.select("node", explode("bands").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    # Few buckets hold more than one line, so use a hash join to avoid sorting all the bands.
    shared_buckets = materialize_step(shared_buckets, "buckets").hint("shuffle_hash")
    members = materialize_step(skew_join(banded, shared_buckets, "bucket"), "members")
    candidate_lines = distinct_lines.join(members, "node", "left_semi")
    lines = materialize_step(
        _with_line_text(docs, candidate_lines), "texts", unique_values=True
    )
    texts = lines.select("node", "text")

    leader_pairs = members.select(col("node").alias("src"), col("leader").alias("dst"))
    forest = union(_verify_pairs(leader_pairs, texts, config))
    non_leaders = members.filter((col("members") > 2) & (col("node") != col("leader")))
    clustered = find(
        non_leaders.select("bucket", "node", col("node").alias("root")), "root", forest
    )
    candidate_pairs = _cross_cluster_candidates(
        materialize_step(clustered, "members"), texts, config
    )
    forest = union(_verify_pairs(candidate_pairs, texts, config), forest)

    positions = find(lines.select(col("node").alias("root"), "place"), "root", forest)
    first_positions = positions.groupBy("root").agg(F.min("place").alias("first"))
    return (
        skew_join(positions, first_positions, "root")
        .filter(col("place") != col("first"))
        .select("place")
    )


def _with_line_text(docs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return each candidate's ``node`` and ``place`` with the line ``text`` from its document."""
    lines_by_doc = candidate_lines.groupBy("place.key").agg(
        collect_list(struct("node", "place")).alias("wanted")
    )
    lines_with_text = transform(
        "wanted", lambda x: x.withField("text", get("lines", x.place.number))
    )
    return (
        skew_join(docs.select(document_key().alias("key"), "text"), lines_by_doc, "key")
        .transform(with_column_no_pushdown, "lines", _split_lines(sanitize_text()))
        .select(inline(lines_with_text))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the distinct (``src``, ``dst``) pairs whose exact similarity meets the threshold."""
    pairs = pairs.filter(col("src") != col("dst")).distinct()
    for endpoint in ("src", "dst"):
        pairs = skew_join(pairs, texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
    scored_pairs = config.hashing.with_similarity(
        repartition_for_compute(pairs, "src", "dst"),
        "src_text",
        "dst_text",
        config.shingle_chars,
    )
    return scored_pairs.filter(col("similarity") >= config.threshold).select(
        "src", "dst"
    )


def _cross_cluster_candidates(
    clustered: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return same-bucket, cross-cluster pairs whose Jaccard upper bound meets the threshold."""
    largest_cluster = max_by("root", struct("count", "root"))
    multi_cluster_buckets = (
        clustered.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            largest_cluster.alias("largest"),
            F.sum("count").alias("all"),
            F.max("count").alias("most"),
        )
        .filter(col("all") > col("most"))
    )
    members = materialize_step(
        skew_join(clustered, multi_cluster_buckets, "bucket"), "members"
    )
    member_texts = repartition_for_compute(
        texts.join(members, "node", "left_semi"), "node"
    )
    sketches = materialize_step(
        config.hashing.parity_sketches(member_texts, config.shingle_chars), "sketches"
    )
    is_minority = col("root") != col("largest")
    line = struct("node", "root", "size", "sketch", is_minority.alias("is_stray"))
    members = members.join(sketches, "node")

    def assign_tile(row_count: Column) -> Column:
        return pmod(xxhash64("node"), ceil(row_count / config.tile_rows))

    def explode_tiles(row_count: Column) -> Column:
        return explode(sequence(lit(0), ceil(row_count / config.tile_rows) - 1))

    total_count = col("all")
    minority_count = col("all") - col("most")
    left = members.filter(is_minority).select(
        "bucket", assign_tile(minority_count), explode_tiles(total_count), line
    )
    right = members.select(
        "bucket", explode_tiles(minority_count), assign_tile(total_count), line
    )
    join_keys = ["bucket", "row", "column"]
    a = col("a")
    b = col("b")
    upper_bound = minhash.jaccard_upper_bound(
        a["size"] + b["size"], a["sketch"], b["sketch"]
    )
    return (
        left.toDF(*join_keys, "a")
        .join(right.toDF(*join_keys, "b"), join_keys)
        .filter((a["root"] != b["root"]) & (~b["is_stray"] | (a["node"] < b["node"])))
        .filter(upper_bound >= config.threshold)
        .select(
            greatest("a.node", "b.node").alias("src"),
            least("a.node", "b.node").alias("dst"),
        )
    )
