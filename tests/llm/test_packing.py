"""Tests for tokenization, chunking and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwatch.llm import packing, queries
from feedwatch.llm.documents import read_table, vocabulary_path
from feedwatch.llm.tokens import token_ids
from tests.llm.corpus import make_documents, generate_text, sort_rows

WORD_TOKENIZER = "word_bpe_49k.json"


def reference_token_ids(
    texts: list, tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def validate_and_measure_sequences(pieces: list, max_tokens: int) -> list[int]:
    """Check for contiguous offsets and sequence IDs and no overflow; return sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_tokens
    )
    return list(lengths.values())


def assert_every_id_is_in_one_piece(pieces: list, docs: list) -> None:
    expected = []
    for doc, ids in zip(docs, reference_token_ids([doc.text for doc in docs])):
        ids.append(1)
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc.doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(token_ids_to_bytes(chunk)),
                    len(ids),
                )
            )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    packed_counts = Counter()
    patterns = packing.packing_patterns(histogram, 32)
    for pattern, count in patterns:
        assert sum(pattern) <= 32
        for length in pattern:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_fills_shortest_pack_first():
    assert packing.packing_patterns({8: 1, 6: 1, 2: 1}, 10) == [((8,), 1), ((6, 2), 1)]
    assert packing.packing_patterns({3: 7}, 10) == [((3, 3, 3), 2), ((3,), 1)]


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    rng = random.Random(3)
    fragments = [
        *" \n\t\v\x1c\x85\xa0\u2003~'sAΣİ1.\u0301\U0001f600",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(300)]
    texts += [generate_text(rng, 300) for _ in range(20)]
    docs_df = make_documents(spark, list(enumerate(texts)))
    result_df = docs_df.select(
        "doc_id", token_ids(spark, "text", vocabulary_path(name), by_word)
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        enumerate(map(token_ids_to_bytes, reference_token_ids(texts, name)))
    )


def test_packs_all_sample_tokens_with_minimal_padding(spark, medium_dir):
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    assert_every_id_is_in_one_piece(
        pieces, read_table(spark, medium_dir, "documents").collect()
    )
    assert np.mean(validate_and_measure_sequences(pieces, 2048)) > 0.99 * 2048


def test_packing_round_trips_documents_with_skewed_lengths(spark):
    texts = ["the same few words"] * 150 + [
        generate_text(random.Random(n), n) for n in range(40)
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    pieces_df = packing.tokenize_into_pieces(
        docs_df, vocabulary_path(WORD_TOKENIZER), 1, 16, by_word=True
    )
    packed_df = packing.pack_pieces(pieces_df, 16, slice_rows=10)
    rows = packed_df.collect()
    assert sort_rows(rows) == sort_rows(
        packing.pack_pieces(pieces_df.repartition(5), 16, 10).collect()
    )
    lengths = validate_and_measure_sequences(rows, 16)
    assembled_rows = packing.assemble_sequences(packed_df, 16, pad_id=70_000).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    }
    assert sorted(16 - ids.count(70_000) for ids in sequences.values()) == sorted(
        lengths
    )
    restored_ids = [[] for _ in texts]
    for row in sorted(rows, key=lambda row: row.start):
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_ids == [[*ids, 1] for ids in reference_token_ids(texts)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    pieces = queries.packing_layout(odd_docs).collect()
    assert_every_id_is_in_one_piece(pieces, odd_docs.collect())
    validate_and_measure_sequences(pieces, 2048)
    assert queries.packing_layout(no_docs).collect() == []
