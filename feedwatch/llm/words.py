"""Dictionary encoding and caching to process each distinct word only once.

Words repeat heavily, so this is much cheaper than processing every occurrence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = pc.list_flatten(word_lists)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.list_value_length(word_lists)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words if is_word.all() else words.filter(is_word))
    return encoded.dictionary, encoded.indices.to_numpy(), text_indices[is_word]


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that lazily calls ``factory(*args)`` once per worker.

    Workers retain broadcast values across tasks, so the object and its internal caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast.value
        if "made" not in state:
            state["made"] = factory(*state["arguments"])
        return state["made"]

    return get_or_create


class WordCache:
    """Cache of computed values by word. Resets once its size exceeds ``capacity`` bytes."""

    def __init__(self, capacity: int = 48 << 20) -> None:
        self._capacity = capacity
        self._known: pa.RecordBatch | None = None

    def values(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return ``compute(words)`` for distinct ``words``, computing only the cache misses."""
        if self._known is None or self._known.nbytes > self._capacity:
            self._known = pa.record_batch({"word": words, "value": compute(words)})
            return self._known["value"]
        input_indices = pc.index_in(self._known["word"], value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_entries = pa.record_batch({"word": new_words, "value": compute(new_words)})
        self._known = pa.concat_batches([self._known, new_entries])
        return self._known["value"].take(cache_indices)
