"""Document fingerprinting with polynomial prefix hashes (Karp and Rabin, 1987).

A single pass over a text computes the hashes of all its prefixes. These give the hash of any
substring in constant time and, by binary search, the longest common extension of two texts from any
pair of positions. Positions are zero-based; positions and lengths are measured in code points.

The functions return column expressions and require no shuffle. Null texts are treated as empty,
texts are never truncated, and each row's result is independent of other rows and columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from feedwatch.llm.batches import code_points, offsets, map_text_batches

# Prime moduli and bases for three independent hashes, 93 bits in total.
MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_540_483_477, 1_103_515_243, 1_664_525_011)

_MODULI = np.array(MODULI)[:, None]


def fingerprint(text: Column | str = "text") -> Column:
    """Return a text's length and hashes as 32 hex digits. Equal texts have equal fingerprints."""
    powers = PowerCache()
    return map_text_batches(
        lambda texts: PrefixHashes(texts, powers).fingerprints(), "string", text
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's ``fingerprint`` and one comparison per keyword argument.

    Each comparison holds the other text's ``fingerprint``, the ``common_prefix`` length, the
    ``common_suffix`` length of the remainder, and ``likeness``: their sum divided by the length of
    the longer text. ``likeness`` is 1 only for equal texts, including two empty ones.
    """
    powers, names = PowerCache(), list(others)

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts, powers)
        comparisons = [
            _build_comparison(hashes, PrefixHashes(other, powers))
            for other in other_texts
        ]
        return pa.StructArray.from_arrays(
            [hashes.fingerprints(), *comparisons], ["fingerprint", *names]
        )

    fields = "fingerprint string, common_prefix bigint, common_suffix bigint, likeness double"
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` struct<{fields}>" for name in names)]
    )
    return map_text_batches(compare_batch, schema, text, *others.values())


def common_extension(
    text: Column, start: Column, other: Column, other_start: Column
) -> Column:
    """Return the common prefix length of ``text[start:]`` and ``other[other_start:]``.

    Two substrings of the same length are equal if the result is at least that length. Returns 0 if
    either position is null or out of bounds.
    """
    powers = PowerCache()

    def compute_extensions(
        texts: pa.Array, others: pa.Array, *starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts, powers)
        right = PrefixHashes(others, powers)
        left_pos, right_pos = (pc.fill_null(pos, -1).to_numpy() for pos in starts)
        limit = np.minimum(left.lengths - left_pos, right.lengths - right_pos)
        valid = (left_pos >= 0) & (right_pos >= 0) & (limit > 0)
        return pa.array(
            left.extension(left_pos * valid, right, right_pos * valid, limit * valid)
        )

    start_cols = [start.cast("bigint"), other_start.cast("bigint")]
    return map_text_batches(
        compute_extensions, "bigint", text, other, beside=start_cols
    )


class PowerCache:
    """Cache of the powers of the bases and their modular inverses, extended on demand."""

    def __init__(self) -> None:
        self._table = np.ones((2, len(MODULI), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        """Return the power and inverse power tables, each indexed by modulus and exponent."""
        while (size := self._table.shape[2]) <= exponent:
            factors = [
                [[pow(b, n, m)] for b, m in zip(BASES, MODULI)] for n in (size, -size)
            ]
            new_powers = self._table * np.array(factors) % _MODULI
            self._table = np.concatenate(
                [self._table, new_powers.astype(np.uint32)], axis=2
            )
        return self._table


class PrefixHashes:
    """Modular prefix hashes for a batch of texts. Methods take and return one value per text."""

    def __init__(self, texts: pa.Array, powers: PowerCache) -> None:
        points, self.lengths = code_points(texts)
        self._firsts = offsets(self.lengths)[:-1]
        # Add 1 so that U+0000 also contributes to the hash.
        digits = points.astype(np.int64) + 1
        base_powers, self._falling = powers.up_to(len(digits))
        self._prefixes = np.zeros((len(MODULI), len(digits) + 1), np.uint32)
        for row, modulus in enumerate(MODULI):
            terms = _mod_in_place(digits * base_powers[row, : len(digits)], modulus)
            self._prefixes[row, 1:] = _mod_in_place(
                np.cumsum(terms, out=terms), modulus
            )

    def spans(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hashes of one substring per text."""
        offset = self._firsts + start
        shifted = (
            self._prefixes[:, offset + length].astype(np.int64)
            - self._prefixes[:, offset]
        )
        return shifted * self._falling[:, offset] % _MODULI

    def fingerprints(self) -> pa.Array:
        """Return the length and hashes of each full text as a hex string."""
        words = np.vstack([self.lengths, self.spans(0, self.lengths)]).T.astype(">u4")
        return pa.array([row.tobytes().hex() for row in words], pa.string())

    def extension(
        self,
        pos: np.ndarray | int,
        other: "PrefixHashes",
        other_pos: np.ndarray | int,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the longest match length after or before the positions, capped at ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            length = (low + high + 1) // 2
            shift = length * backwards
            equal = (
                self.spans(pos - shift, length)
                == other.spans(other_pos - shift, length)
            ).all(0)
            low = np.where(equal, length, low)
            high = np.where(equal, high, length - 1)
        return low


def _build_comparison(left: PrefixHashes, right: PrefixHashes) -> pa.Array:
    min_len, max_len = np.sort([left.lengths, right.lengths], axis=0)
    prefix = left.extension(0, right, 0, min_len)
    suffix = left.extension(
        left.lengths, right, right.lengths, min_len - prefix, backwards=True
    )
    similarity = np.divide(
        prefix + suffix, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    return pa.StructArray.from_arrays(
        [right.fingerprints(), prefix, suffix, similarity],
        ["fingerprint", "common_prefix", "common_suffix", "likeness"],
    )


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values % modulus`` in place. Division by a constant is vectorised; ``%`` is not."""
    values -= values // modulus * modulus
    return values
