"""Pack documents into fixed-length sequences using shortest-pack-first histogram packing.

Follows Krell, Kosec, Perez and Fitzgibbon (2021). Only the histogram of piece lengths is packed, so
planning cost is independent of corpus size. The plan is a list of patterns with counts, and each
piece is assigned a slot by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from feedwatch.llm.steps import materialize_step
from feedwatch.llm.tokens import ID_BYTES, token_ids

Pattern = tuple[int, ...]

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "stop_rank",
    "first_sequence",
    "first_offset",
    "repeats",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of up to ``max_tokens`` tokens.

    Only a document's last piece can be shorter. Each piece has a ``doc_id``, the ``start`` and
    ``length`` of its ``ids`` (see ``token_ids``), and the document's token count, ``doc_tokens``.
    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are also
    processed. Other columns are ignored.
    """
    eos = lit(eos_id.to_bytes(ID_BYTES, "little"))
    ids = concat(token_ids(docs.sparkSession, "text", tokenizer_file, by_word), eos)
    start = col("start")
    doc_tokens = col("doc_tokens")
    return (
        docs.select("doc_id", ids.alias("ids"))
        .withColumn("doc_tokens", _div(octet_length("ids"), lit(ID_BYTES)))
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, lit(max_tokens))))
        .select(
            "doc_id",
            start,
            least(doc_tokens - start, lit(max_tokens)).alias("length"),
            substring("ids", start * ID_BYTES + 1, max_tokens * ID_BYTES).alias("ids"),
            doc_tokens,
        )
    )


def pack_pieces(
    pieces_df: DataFrame, max_tokens: int, slice_rows: int = 2_000
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each piece from ``tokenize_into_pieces``.

    Sequences are numbered from 0 and filled contiguously from offset 0. All columns are preserved.
    Pieces of equal length are ordered by a hash of their position in the document, so the result
    is deterministic. Each task ranks at most about ``slice_rows`` pieces of a given length. Empty
    input returns no rows.
    """
    piece_key = struct("doc_id", "start", "doc_tokens").alias("place")
    pieces_df = materialize_step(
        pieces_df.select("length", piece_key, struct("*").alias("row")), "pieces"
    )
    histogram = dict(pieces_df.groupBy("length").count().collect())
    # Small enough to broadcast: each length adds at most three patterns, and each pattern has
    # fewer than sqrt(2 * max_tokens) distinct lengths.
    slots_df = broadcast(
        pieces_df.sparkSession.createDataFrame(_build_slots(histogram, max_tokens))
    )
    rank, repeats = col("rank"), col("repeats")
    rank_in_slot = rank - col("first_rank")
    packed_row = (
        col("row")
        .withField("sequence_id", col("first_sequence") + _div(rank_in_slot, repeats))
        .withField(
            "offset", col("first_offset") + rank_in_slot % repeats * col("length")
        )
    )
    return (
        _rank_within_length(pieces_df, histogram, slice_rows)
        .join(slots_df, "length")
        .filter((rank_in_slot >= 0) & (rank < col("stop_rank")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed_df: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return the padded ``ids`` and the piece ``doc_ids`` and ``lengths`` per ``sequence_id``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, max_tokens * ID_BYTES, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def packing_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[tuple[Pattern, int]]:
    """Return each pattern of piece lengths and the number of packs that use it.

    Pieces are processed longest first and added to the shortest packs if they fit. The remaining
    pieces go into new packs, each filled with as many as fit, since it is then the shortest.
    """
    if not all(0 < length <= max_tokens for length in histogram):
        raise ValueError(f"every piece must have from 1 to {max_tokens} tokens")
    heap: list[tuple[int, Pattern, int]] = []

    def push_packs(used_tokens: int, pattern: Pattern, count: int) -> None:
        if used_tokens and count:
            heapq.heappush(heap, (used_tokens, pattern, count))

    for length, num_pending in sorted(histogram.items(), reverse=True):
        while num_pending and heap and heap[0][0] + length <= max_tokens:
            used_tokens, pattern, count = heapq.heappop(heap)
            num_extended = min(count, num_pending)
            push_packs(used_tokens + length, (*pattern, length), num_extended)
            push_packs(used_tokens, pattern, count - num_extended)
            num_pending -= num_extended
        pieces_per_pack = max_tokens // length
        num_full_packs, remainder = divmod(num_pending, pieces_per_pack)
        push_packs(
            length * pieces_per_pack, (length,) * pieces_per_pack, num_full_packs
        )
        push_packs(length * remainder, (length,) * remainder, 1)
    return [(pattern, count) for _, pattern, count in sorted(heap, reverse=True)]


def _build_slots(histogram: Mapping[int, int], max_tokens: int) -> pa.Table:
    """Map each run of equal lengths in a pattern to its rank range, first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in packing_patterns(histogram, max_tokens):
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, repeats)
            )
            offset += repeats * length
        sequence_id += count
    rows = [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots]
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int], slice_rows: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting frequent lengths to avoid skew."""
    lengths = range(max(histogram, default=0) + 1)
    salt_counts_json = str(
        [histogram.get(length, 0) // slice_rows + 1 for length in lengths]
    )
    salt_count = get(
        from_json(lit(salt_counts_json), "array<bigint>"), col("length").cast("int")
    )
    salted_df = pieces_df.withColumn("salt", pmod(xxhash64("place"), salt_count))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts_df = salted_df.groupBy("length", "salt").count()
    offsets_df = counts_df.select(
        "length", "salt", (running_count - col("count")).alias("before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("place")
    )
    return salted_df.join(offsets_df, ["length", "salt"]).withColumn(
        "rank", col("before") + local_rank - 1
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
