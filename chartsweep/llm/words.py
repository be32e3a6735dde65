"""Word-level splitting and caching, so that frequent words are encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartsweep.llm.tasks import get_utf8_buffers

ID_LISTS = pa.list_(pa.int32())

# Cache limits between calls: number of entries (about 40 bytes each) and total size in bytes.
_MEMO_STRINGS = 1 << 20
_MEMO_BYTES = 64 << 20

# Maximum number of uncached strings converted to Python objects at a time.
_PORTION = 1 << 15


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every whitespace run. Words keep their whitespace, so this is lossless.

    Splits are skipped after any character that shares its UTF-8 lead byte with a non-ASCII
    whitespace character (C2, or E1 to E3). This does not affect the encoding.
    """
    data, text_offsets = get_utf8_buffers(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, text_offsets).astype(np.int32), words
    )


class EncodingCache:
    """Memoizes ``encode_fn``, evicting the least frequently used strings, with decay over time.

    The cache only affects performance: results never depend on its contents.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], portion: int = _PORTION
    ):
        self._encode, self._portion = encode_fn, portion
        self._strings = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)
        self._use = np.zeros(0, np.float32)

    def encode_lists(self, string_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of strings."""
        dict_array = string_lists.values.dictionary_encode()
        cache_indices = self._learn(dict_array.dictionary)
        ids = self._ids.take(cache_indices).take(dict_array.indices)
        self._forget_rare()
        return pa.ListArray.from_arrays(
            ids.offsets.take(string_lists.offsets), ids.values
        )

    def _learn(self, unique_strings: pa.StringArray) -> np.ndarray:
        """Encode and store any cache misses, and return the cache index of each string."""
        input_indices = (
            pc.index_in(self._strings, unique_strings).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_strings), -1)
        cache_indices[input_indices[hits]] = hits
        misses = unique_strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        batches = (
            misses[i : i + self._portion] for i in range(0, len(misses), self._portion)
        )
        encoded = [self._encode(batch.to_pylist()) for batch in batches]
        self._strings = pa.concat_arrays([self._strings, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._use = np.concatenate(
            [self._use * 0.98, np.zeros(len(misses), np.float32)]
        )
        self._use[cache_indices] += 1
        return cache_indices

    def _forget_rare(self) -> None:
        while (
            len(self._use) > _MEMO_STRINGS
            or self._strings.nbytes + self._ids.nbytes > _MEMO_BYTES
        ):
            num_to_evict = (len(self._use) + 3) // 4
            keep_indices = np.argpartition(self._use, num_to_evict - 1)[num_to_evict:]
            self._strings, self._ids = self._strings.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._use = self._use[keep_indices]
