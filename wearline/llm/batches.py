"""Small NumPy views of the Arrow batches that tasks receive."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in runs of about this many bytes, whose work arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 17
# 2**64 over the golden ratio, the usual multiplier of multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_SPACE = ord(" ")


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices that hold about ``CHUNK_BYTES`` of a non-null column, and at least one row."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch[column]).to_numpy()) // CHUNK_BYTES
        for first, end in pairwise(
            [*np.flatnonzero(np.diff(filled, prepend=-1)), len(batch)]
        ):
            yield batch.slice(first, end - first)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Binary values end to end, and where each starts, followed by where the last ends."""
    contents = values.to_pylist()
    return np.frombuffer(b"".join(contents), np.uint8), np.cumsum(
        [0, *map(len, contents)]
    )


class CharNGramHasher:
    """Hashed character n-grams of lower-cased texts, in which one space stands around and between the words.

    Words are made of letters and marks. Characters beyond the basic plane, mostly emoji, separate words.
    """

    def __init__(self, orders: range, bits: int):
        self.orders, self.bits = orders, bits
        characters = map(chr, range(1 << 16))
        self._folded = np.array(
            [
                ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
                for c in characters
            ],
            np.uint16,
        )

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every n-gram's row and bucket, in portions of bounded size however long a text is."""
        letters, rows = self._normalised(texts)
        for first in range(0, len(letters), CHUNK_BYTES):
            reach = slice(first, first + CHUNK_BYTES + self.orders[-1] - 1)
            part = letters[reach].astype(np.uint64)
            owners = rows[reach].astype(np.int64)
            hashes = np.zeros(min(len(part), CHUNK_BYTES), np.uint64)
            for order in range(1, self.orders.stop):
                last = slice(order - 1, order - 1 + CHUNK_BYTES)
                count = len(part[last])
                hashes = (hashes[:count] + part[last]) * np.uint64(HASH_MULTIPLIER)
                if order in self.orders:
                    inside = owners[:count] == owners[last]
                    yield owners[:count][inside], (
                        hashes[inside] >> np.uint64(64 - self.bits)
                    ).view(np.int64)

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = [f" {text} " for text in texts.to_pylist()]
        letters = self._folded.take(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), mode="clip"
        )
        rows = np.repeat(
            np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
        )
        kept = letters != _SPACE
        kept[1:] |= kept[:-1] | (rows[1:] != rows[:-1])
        kept[0] = True
        return letters[kept], rows[kept]
