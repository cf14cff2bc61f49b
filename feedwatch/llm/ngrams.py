"""Extract hashed n-gram indicator features from batches of text.

A token is a run of letters, digits, symbols or line breaks; non-ASCII characters count as letters.
N-grams are built from both tokens and token shapes. A shape encodes only a token's character
classes and whether it repeats the previous token, so all-caps text, symbol noise and repetition
can be detected even in out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa

from feedwatch.llm.batches import flatten_utf8_bytes

_TOKEN_ORDER = 2
_SHAPE_ORDER = 5

_BLANK = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_SIGN = 8
_BREAK = 16
_REPEAT = 32
_CHAR_CLASSES = np.full(256, _SIGN, np.uint8)
_CHAR_CLASSES[list(string.whitespace.encode())] = _BLANK
_CHAR_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _LOWER
_CHAR_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_CHAR_CLASSES[list(string.digits.encode())] = _DIGIT
_CHAR_CLASSES[ord("\n")] = _BREAK
_RUN_CLASSES = np.where(_CHAR_CLASSES == _UPPER, _LOWER, _CHAR_CLASSES)

# 2**64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_indicators(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature) pairs; features are < ``2**feature_bits``."""
    text_indices, token_hashes, shapes = _tokenize(texts)
    keys = []
    for values, max_order in ((token_hashes, _TOKEN_ORDER), (shapes, _SHAPE_ORDER)):
        ngram_hashes = np.full(len(values) + 1, max_order, np.uint64)
        for offset in range(min(max_order, len(values))):
            ngram_hashes = _mix_hash(
                ngram_hashes[:-1] * _HASH_MULTIPLIER + values[offset:]
            )
            is_same_text = text_indices[: len(ngram_hashes)] == text_indices[offset:]
            features = (ngram_hashes >> np.uint64(64 - feature_bits)).view(np.int64)
            keys.append(
                (text_indices[offset:] << feature_bits | features)[is_same_text]
            )
    keys = np.sort(np.concatenate([np.empty(0, np.int64), *keys]))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys >> feature_bits, keys & ((1 << feature_bits) - 1)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return each token's text index, hash and shape."""
    data, text_offsets = flatten_utf8_bytes(texts)
    run_classes = _RUN_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = run_classes[1:] != run_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    positions = np.arange(len(data)) - np.repeat(starts, np.diff(boundaries))
    is_token = run_classes[starts] != _BLANK
    token_hashes = np.add.reduceat(
        _mix_hash((positions << 8 | data).view(np.uint64) + _HASH_MULTIPLIER), starts
    )[is_token]
    shapes = np.bitwise_or.reduceat(_CHAR_CLASSES.take(data), starts)[is_token].astype(
        np.uint64
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts[is_token], text_offsets))
    )
    shapes[1:][
        (token_hashes[1:] == token_hashes[:-1])
        & (text_indices[1:] == text_indices[:-1])
    ] |= np.uint64(_REPEAT)
    return text_indices, token_hashes, shapes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values
