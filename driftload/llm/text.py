"""Words and word hashes of whole Arrow columns of text, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd base of the polynomial that hashes a word's bytes (any odd 64-bit number works).
BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
# Bytes of text hashed at a time; a longer word is still hashed whole.
PIECE_BYTES = 1 << 19
# Bytes of text that ``slices`` lets through at a time.
SLICE_BYTES = 1 << 22

_upper = {c: c + 32 for c in range(0x41, 0x5B)}


def byte_table(separators: list[int]) -> bytes:
    """A 256-byte translation table: A-Z to a-z, and each separator to the zero byte.

    A zero byte that is no separator becomes 0xFF, which UTF-8 text never holds.
    """
    return bytes(0 if b in separators else _upper.get(b, b or 0xFF) for b in range(256))


#: Words are runs of anything but ASCII white space.
SPACED = byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
ALPHANUMERIC = byte_table([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def plain_words(text: bytes, table: bytes) -> list[bytes]:
    """The words of one text under ``table``, in order."""
    return [w for w in text.translate(table).split(b"\0") if w]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and its ``len + 1`` row offsets; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: int, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in smaller batches, each with about ``most_bytes`` of text in a column, or one longer text.

    Arrays made from a batch then stay small, however many rows or long texts Spark hands over at once.
    """
    for batch in batches:
        if not len(batch):
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            begun = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, begun + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (in place); equal values stay equal, others differ."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence from the hash of all but its last word and that of the last word."""
    return mix(left * np.uint64(0x9FB21C651E98DF25) + np.uint64(0x2545F4914F6CDD1D) + right)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers.get("up", ())) < n:
        n = max(n, PIECE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            step = np.full(n, base, np.uint64)
            step[0] = 1
            _powers[name] = np.multiply.accumulate(step)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of many texts: 64-bit hashes in order, and each row's ``len + 1`` bounds.

    Memory beside the result stays within a few times ``PIECE_BYTES`` unless a single word is longer.
    """
    lookup = np.frombuffer(table, np.uint8)
    out, starts_at = [], []
    begin, total = 0, len(data)
    while begin < total:
        end = min(total, begin + PIECE_BYTES)
        while end < total:  # cut where no word is cut
            gap = np.flatnonzero(lookup[data[begin:end]] == 0)
            if len(gap):
                end = begin + int(gap[-1]) + 1
                break
            end = min(total, end + PIECE_BYTES)
        b = lookup[data[begin:end]]
        n = len(b)
        inside = b != 0
        edge = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edge] = inside[edge]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        inner = edge[edge > 0]
        last[inner - 1] = inside[inner - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(b * up[:n], out=sums[1:])
        out.append(mix((sums[e + 1] - sums[s]) * down[s]))
        starts_at.append(s + begin)
        begin = end
    if not out:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(out), np.searchsorted(np.concatenate(starts_at), offsets)
