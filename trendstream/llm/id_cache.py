"""A per-worker cache of token ids, keyed by pre-token."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendstream.llm import arrays

CACHE_BYTES = 1 << 25

# Longer pre-tokens rarely recur, and caching them would evict many that do.
MAX_CACHED_LENGTH = 40

_NUM_PAGES = 32
_ENTRY_SCHEMA = pa.schema({"pretoken": pa.string(), "ids": pa.binary()})


class IdCache:
    """A cache of `encode` results, limited to about `capacity` bytes.

    Entries are stored in pages of Arrow arrays at about 35 bytes per word, a seventh of the cost
    of a dict. When the cache is full, the oldest page is evicted. Every lookup scans all pages,
    so look up pre-tokens in large batches.
    """

    def __init__(
        self, encode: Callable[[str], list[int]], capacity: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._pages: list[pa.RecordBatch] = []

    @property
    def nbytes(self) -> int:
        """Total size of the cached entries in bytes."""
        return sum(page.nbytes for page in self._pages)

    def packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return each pre-token's ids as packed int32 bytes. `pretokens` must be distinct."""
        pretokens = pretokens.cast(pa.string())
        cached = pa.Table.from_batches(self._pages, _ENTRY_SCHEMA)
        indices = pc.index_in(cached["pretoken"], pretokens)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pretokens)), hits)
        encoded = self._entries(pretokens.take(misses))
        self._remember(
            encoded.filter(arrays.row_lengths(encoded["pretoken"]) <= MAX_CACHED_LENGTH)
        )

        packed = pa.concat_arrays(
            [*cached["ids"].filter(indices.is_valid()).chunks, encoded["ids"]]
        )
        return packed.take(np.concatenate((hits, misses)).argsort())

    def _entries(self, pretokens: pa.Array) -> pa.RecordBatch:
        texts = pretokens.to_numpy(zero_copy_only=False)
        packed = (array("i", self._encode(text)).tobytes() for text in texts)
        return pa.record_batch(
            [pretokens, pa.array(packed, pa.binary())], _ENTRY_SCHEMA
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < self._capacity / _NUM_PAGES:
            entries = pa.concat_batches([self._pages.pop(), entries])
        self._pages.append(entries)
        while self.nbytes > self._capacity:
            del self._pages[0]
