"""Words of many texts at once, found and hashed with numpy on the bytes of an Arrow column.

UTF-8 keeps ASCII bytes apart from all others, so words that are bounded by
ASCII characters can be found without decoding the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Each byte with A-Z lower-cased.
LOWER = np.array([*range(65), *range(97, 123), *range(91, 256)], np.uint8)
#: Bytes of text that a worker handles at once; a longer text is handled alone.
CHUNK = 4_000_000
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))


class Words(NamedTuple):
    """All words of a column of texts, in order."""

    data: np.ndarray  #: bytes of all texts, lower-cased
    starts: np.ndarray  #: where each word begins in ``data``
    ends: np.ndarray  #: where it ends, exclusive
    text: np.ndarray  #: the row of its text

    def strings(self, which: np.ndarray) -> pa.Array:
        """The words with the numbers ``which``."""
        starts, sizes = self.starts[which], (self.ends - self.starts)[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        gathered = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(gathered)).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        sums = np.cumprod(np.full(len(self.data) + 1, FACTOR, np.uint64))  # arrays as long as the texts are reused
        np.multiply(sums[:-1], self.data, out=sums[1:])
        sums[0] = 0
        np.cumsum(sums, out=sums)
        keys = sums[self.ends] - sums[self.starts]
        sums[:] = INVERSE
        keys *= np.cumprod(sums, out=sums)[self.starts]
        return mixed(keys + (self.ends - self.starts).astype(np.uint64))


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with every bit spread over all others."""
    keys = (keys ^ (keys >> np.uint64(32))) * MIX
    return keys ^ (keys >> np.uint64(32))


def split_texts(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of ``texts``: runs of bytes for which the table ``word_bytes`` is true.  Null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = LOWER[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    bounds = np.unique(offsets - offsets[0])[:-1]  # where a text with any bytes begins
    inside = word_bytes[data]
    follows = np.zeros(len(data) + 1, bool)  # a word goes on from the byte before
    follows[1:-1] = inside[:-1] & inside[1:]
    follows[bounds] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.flatnonzero(inside & ~follows[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(offsets - offsets[0], starts, side="right") - 1)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows, so that few hold more than ``most`` bytes, or list elements, in ``column``."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.searchsorted(ends, np.arange(most, ends[-1] if len(ends) else 0, most)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
