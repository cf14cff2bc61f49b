"""Encode full texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from feedwatch.llm.batches import BATCH_BYTES, map_text_batches
from feedwatch.llm.words import WordCache, dictionary_encode_words, cache_per_worker

ID_BYTES = 4
_WORDS_PER_CALL = 256
_SEPARATOR = " ~ "


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str, by_word: bool = False
) -> Column:
    """Encode a text column as little-endian uint32 token IDs, without adding special tokens.

    The tokenizer file is read once and broadcast to the executors. Use ``by_word`` only if the
    tokenizer discards whitespace and never uses context across it. Each worker then encodes each
    distinct word only once, which produces the same IDs several times faster.
    """
    get_encoder = cache_per_worker(
        spark, _Encoder, Path(tokenizer_file).read_text("utf-8")
    )
    if not by_word:
        return map_text_batches(
            lambda texts: get_encoder().encode(texts), "binary", text
        )
    return map_text_batches(
        lambda texts: get_encoder().encode_by_word(texts),
        "binary",
        text,
        slice_bytes=2 * BATCH_BYTES,
    )


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._memo = WordCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        words, word_indices, text_indices = dictionary_encode_words(texts)
        ids = self._memo.values(words, self._encode_words).take(word_indices)
        offsets = np.searchsorted(
            text_indices, np.arange(len(texts) + 1, dtype=np.int32)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        starts = range(0, len(words) + 1, _WORDS_PER_CALL)
        return pa.concat_arrays(
            [self._at_once(words[i : i + _WORDS_PER_CALL]) for i in starts]
        )

    def _at_once(self, words: pa.Array) -> pa.Array:
        """Encode words in one tokenizer call by appending a separator to each.

        Falls back to per-word encoding if the separator is not a single token or its ID also
        occurs within a word.
        """
        if len(self._separator) != 1:
            return self.encode(words)
        ids = self._ids(_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""]))
        word_ends = np.flatnonzero(ids == self._separator)
        if len(word_ends) != len(words):
            return self.encode(words)
        offsets = (
            np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
            * ID_BYTES
        )
        buffers = map(pa.py_buffer, [offsets, np.delete(ids, word_ends)])
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")
