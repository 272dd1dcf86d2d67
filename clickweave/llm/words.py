"""Memoization of expensive computations, so they run once per distinct word instead of once per occurrence."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from clickweave.llm.arrays import Lists, to_numpy

# The cache is cleared once it exceeds this size. Each entry counts its data plus a fixed Python object overhead.
_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 160


class WordCache:
    """Maps each word of a text to the numeric encoding that ``compute`` returns, caching the results.

    ``compute`` takes a list of words and returns each word's encoding as the bytes of a ``dtype`` array.
    """

    def __init__(self, compute: Callable[[list], Iterable[bytes]], dtype: type):
        self._compute, self._dtype = compute, dtype
        self._known, self._size = {}, 0

    def expand(self, word_lists: pa.ListArray) -> Lists:
        """Return the encodings of each list's words, concatenated in order."""
        dict_array = word_lists.flatten().dictionary_encode()
        encodings = pa.array(
            self._look_up(to_numpy(dict_array.dictionary).tolist()), pa.large_binary()
        )
        encoded_words = Lists.of_binary(encodings.take(dict_array.indices), self._dtype)
        list_offsets = np.asarray(word_lists.offsets)
        return Lists(
            encoded_words.values, encoded_words.offsets[list_offsets - list_offsets[0]]
        )

    def _look_up(self, words: list) -> list[bytes]:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            encodings = list(self._compute(misses))
            cache.update(zip(misses, encodings, strict=True))
            self._size += (
                _ENTRY_BYTES * len(misses)
                + sum(map(len, misses))
                + sum(map(len, encodings))
            )
        return list(map(cache.__getitem__, words))
