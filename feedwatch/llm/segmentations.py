"""Lattices of all possible segmentations of words into pieces from a fixed subword vocabulary."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedwatch.llm.batches import flatten_utf8_bytes, slice_by_size

_CELLS_PER_LATTICE = 1 << 20


def read_pieces(rank_file: str) -> list[bytes]:
    """Read a byte-level vocabulary file with one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(rank_file).read_bytes().splitlines()
    ]


def build_piece_trie(pieces: Sequence[bytes]) -> pd.Series:
    """Build a trie where entry ``n - 1`` holds the id of the piece ending at node ``n``, or -1.

    Each entry is indexed by ``parent_node * 256 + byte``, where ``byte`` labels the incoming edge.
    """
    if not {bytes([byte]) for byte in range(256)} <= set(pieces):
        raise ValueError("the vocabulary must have every single byte as a piece")
    transitions: dict[int, int] = {}
    piece_by_node = {}
    for piece_id, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        piece_by_node[node] = piece_id
    return pd.Series(
        [piece_by_node.get(node, -1) for node in transitions.values()],
        list(transitions),
        np.int32,
    )


def iter_lattices(
    words: pa.Array, trie: pd.Series, num_models: int = 1
) -> Iterator[tuple[slice, "Lattice"]]:
    """Yield slices of ``words`` and their lattices, sized to score ``num_models`` models at once."""
    for chunk in slice_by_size(
        pc.binary_length(words).to_numpy(), _CELLS_PER_LATTICE // (num_models + 4)
    ):
        yield chunk, Lattice(words[chunk], trie)


class Lattice:
    """A segmentation lattice with a node per byte position and an edge per matching piece.

    Each word is prefixed with a space to match byte-level vocabularies. Sums are computed in log
    space and vectorised over all words, advancing one position per step.
    """

    def __init__(self, words: pa.Array, trie: pd.Series) -> None:
        data, word_offsets = flatten_utf8_bytes(words)
        sizes = np.diff(word_offsets) + 1
        # Each word has a node before every byte (including the leading space) and an end node.
        data = np.insert(data, np.repeat(word_offsets, 2)[1:-1], ord(" "))
        self._word = np.repeat(np.arange(len(sizes)), sizes + 1)
        self._ends = np.cumsum(sizes + 1) - 1
        self._ahead = self._ends[self._word] - np.arange(len(data))
        self._behind = sizes[self._word] - self._ahead

        edges = []
        piece_by_node = trie.to_numpy()
        depth = 0
        src = np.flatnonzero(self._ahead)
        node = np.zeros(len(src), np.int64)
        while len(src):
            node = trie.index.get_indexer(node * 256 + data[src + depth]) + 1
            src = src[node > 0]
            node = node[node > 0]
            depth = depth + 1
            piece_ids = piece_by_node[node - 1]
            match_starts = src[piece_ids >= 0]
            edges.append(
                (match_starts, match_starts + depth, piece_ids[piece_ids >= 0])
            )
            has_more_bytes = self._ahead[src] > depth
            src = src[has_more_bytes]
            node = node[has_more_bytes]
        self._src, self._dst, self._piece = map(np.concatenate, zip(*edges))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over all segmentations.

        ``log_probs`` has a row per piece and a column per language.
        """
        return _forward_log_sums(
            self._src, self._dst, self._behind, log_probs[self._piece]
        )[self._ends]

    def add_piece_counts(
        self,
        totals: np.ndarray,
        log_probs: np.ndarray,
        languages: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Add expected piece counts per language to ``totals``, weighted by ``word_counts``."""
        word_indices = self._word[self._src]
        indices = self._piece, languages[word_indices]
        weights = log_probs[indices].astype(np.float64)
        forward = _forward_log_sums(self._src, self._dst, self._behind, weights)
        backward = _forward_log_sums(self._dst, self._src, self._ahead, weights)
        log_posteriors = (
            forward[self._src]
            + weights
            + backward[self._dst]
            - forward[self._ends][word_indices]
        )
        flat_indices = np.ravel_multi_index(indices, totals.shape)
        np.add.at(
            totals.reshape(-1),
            flat_indices,
            np.exp(log_posteriors) * word_counts[word_indices],
        )


def _forward_log_sums(
    src: np.ndarray, dst: np.ndarray, steps: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run the forward algorithm, returning each node's log-sum-exp over all paths from step 0."""
    order = np.argsort(steps[dst] * len(steps) + dst)
    src = src[order]
    dst = dst[order]
    weights = weights.take(order, axis=0)
    edge_offsets = np.flatnonzero(np.diff(dst, prepend=-1, append=-1))
    dst_nodes = dst[edge_offsets[:-1]]
    step_offsets = np.flatnonzero(
        np.diff(steps[dst_nodes], prepend=-1, append=-1)
    ).tolist()
    log_sums = np.zeros((len(steps), *weights.shape[1:]), weights.dtype)
    for start, stop in zip(step_offsets, step_offsets[1:]):
        edges = slice(edge_offsets[start], edge_offsets[stop])
        terms = log_sums.take(src[edges], axis=0) + weights[edges]
        log_sums[dst_nodes[start:stop]] = np.logaddexp.reduceat(
            terms, edge_offsets[start:stop] - edges.start
        )
    return log_sums
