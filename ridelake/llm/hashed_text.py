"""Vectorised word splitting, hashing and n-grams over Arrow text columns.

All functions work on the UTF-8 bytes of many texts at once, so a task spends
its time in numpy instead of per-word Python. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step works on; the intermediate arrays take about 20 times as much.
CHUNK_BYTES = 1 << 18

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# Byte tables, 1 for the bytes of a word: words that end at ASCII white space only,
# and words of ASCII letters, digits and any character beyond ASCII.
SPACED = bytes(b not in (0x20, *range(0x09, 0x0E)) for b in range(256))
ALPHANUMERIC = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))

_random = np.random.default_rng(20240229)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_VECTOR_BYTES = 64
_PLACES = _random.integers(1, 2**64, 64, dtype=np.uint64, endpoint=False) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes (a longer text stands alone)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def all_chunks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from chunks(batch, column)


def flat(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (with the end as last entry)."""
    text = pc.fill_null(text, "")
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    offsets = np.frombuffer(text.buffers()[1], dtype=kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = text.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(
    data: np.ndarray, offsets: np.ndarray, letters: bytes, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first byte and end byte of every word.

    ``letters`` marks the bytes that belong to words; ``fold`` treats A-Z as a-z.
    """
    raw = data.tobytes()
    inside = np.frombuffer(b"\0" + raw.translate(letters) + b"\0", np.uint8)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    joints = np.unique(offsets)
    joints = joints[(inside[joints] & inside[joints + 1]) == 1]
    if joints.size:  # a word ends with its text even if the next text goes on with a letter
        edges = np.sort(np.concatenate([edges, joints, joints]))
    starts, ends = edges[::2], edges[1::2]
    own = np.frombuffer((raw.translate(_LOWER) if fold else raw) + bytes(8), np.uint8)
    eights = np.ndarray((data.size + 1,), "<u8", own, strides=(1,))
    lengths = ends - starts
    hashes, rest = lengths.astype(np.uint64), np.arange(starts.size)
    for k in range(0, _VECTOR_BYTES, 8):
        rest = rest[lengths[rest] > k] if k else rest
        if not rest.size:
            break
        block = eights[starts[rest] + k] & _MASKS[np.minimum(lengths[rest] - k, 8)]
        value = (hashes[rest] ^ block) * _MULTIPLIER
        hashes[rest] = value ^ (value >> np.uint64(29))
    for i in np.flatnonzero(lengths > _VECTOR_BYTES).tolist():
        hashes[i] = int.from_bytes(blake2b(own[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return mix(hashes), np.searchsorted(offsets, starts, side="right") - 1, starts, ends


def ngrams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of ``n`` words within a text."""
    count = max(0, hashes.size - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * _PLACES[k]
    whole = owner[:count] == owner[n - 1 : n - 1 + count]
    return mix(total[whole] + np.uint64(n)), owner[:count][whole]


def shingle_sets(text: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: sorted values, and where each text's values start.

    A text of fewer words (but not none) has its whole sequence as one shingle.
    """
    data, offsets = flat(text)
    hashes, owner, _, _ = words(data, offsets, SPACED)
    values, of = ngrams(hashes, owner, n)
    counts = np.bincount(owner, minlength=len(text))
    short = (counts > 0) & (counts < n)
    if short.any():
        keep = short[owner]
        own, doc = hashes[keep], owner[keep]
        begins = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        place = np.arange(doc.size) - np.repeat(begins, np.diff(np.r_[begins, doc.size]))
        whole = mix(np.add.reduceat(own * _PLACES[place], begins) + counts[doc[begins]].astype(np.uint64))
        values, of = np.r_[values, whole], np.r_[of, doc[begins]]
        order = np.argsort(of, kind="stable")
        values, of = values[order], of[order]
    bounds = np.searchsorted(of, np.arange(len(text) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(values.size, dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    return values[new], np.r_[0, np.cumsum(new)][bounds]
