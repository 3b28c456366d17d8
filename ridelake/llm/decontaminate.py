"""Find benchmark passages in training texts with an FM-index per shard of texts.

Each task indexes the texts it reads, a bounded shard at a time, and looks up
all benchmark phrases in it at once. Only words that occur in the benchmark are
told apart; runs too short for any phrase are left out of the index, which
changes no result and keeps the index small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import hashed_text as H

# Text bytes of one indexed shard, and benchmark words that are sent to the tasks at once.
SHARD_BYTES = 4 << 20
BLOCK_WORDS = 1 << 20
_SAMPLE = 8

REPORT = ("n_words long, n_hit long, items array<{item}>, spans array<struct<start: int, stop: int>>")


class Phrases(NamedTuple):
    """Benchmark phrases of at most ``n`` words, as symbols; unused places are -1."""

    vocabulary: np.ndarray  # sorted word hashes; symbol = place + 1
    symbols: np.ndarray  # (phrase, n)
    lengths: np.ndarray
    owners: list  # the items that contain each phrase


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", n: int = 13,
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to every row what it shares with the benchmark.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    counting as a-z. A phrase is ``n`` consecutive words of an item, or all its
    words if it has fewer. New columns (existing ones of these names are
    replaced): ``n_words``; ``n_hit``, the words inside any occurrence of a
    phrase; ``items``, the sorted ids of items with an occurring phrase;
    ``spans``, the merged stretches to remove as byte positions in the UTF-8
    text. NULL and empty texts have no words. Items without words match nothing.
    The benchmark is read in blocks of bounded size, one pass over the texts each.
    """
    item_type = dict(benchmark.dtypes)[item_id_col]
    report = REPORT.format(item=item_type)
    names = [part.split(" ")[0] for part in report.split(", ") if part.split(" ")[0] in ("n_words", "n_hit", "items", "spans")]
    out = docs.drop(*names)
    kept = out.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields) + ", " + report
    out = out.selectExpr("*", *[f"cast(null as {dict(_fields(report))[c]}) as {c}" for c in names])
    for block in _blocks(benchmark.select(item_id_col, item_text_col), n):
        out = out.mapInArrow(_marker(docs.sparkSession.sparkContext.broadcast(block), text_col), schema)
    return out.select(*kept, *names)


def is_contaminated() -> F.Column:
    """Whether a marked row shares at least a twentieth of its words with the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def without_spans(text: str, spans: list) -> str:
    """The text with the marked stretches cut out."""
    raw, parts, at = (text or "").encode(), [], 0
    for start, stop in spans or []:
        parts.append(raw[at:start])
        at = stop
    return b"".join([*parts, raw[at:]]).decode()


def _fields(report: str) -> list[tuple[str, str]]:
    head, spans = report.split(", spans ")
    return [tuple(part.split(" ", 1)) for part in head.split(", ")] + [("spans", spans)]


def _blocks(items: DataFrame, n: int) -> Iterator[Phrases]:
    """Phrases of the whole benchmark, so many items at a time that a block stays small."""
    ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "") // 4
        if size >= BLOCK_WORDS:
            yield _phrases(ids, texts, n)
            ids, texts, size = [], [], 0
    yield _phrases(ids, texts, n)


def _phrases(ids: list, texts: list, n: int) -> Phrases:
    hashes, owner, _, _ = H.words(*H.flat(pa.array(texts, pa.string())), H.ALPHANUMERIC)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    owners: dict[tuple, set] = {}
    for i, item_id in enumerate(ids):
        own = (symbols[np.searchsorted(owner, i) : np.searchsorted(owner, i, side="right")] + 1).tolist()
        for k in range(max(min(1, len(own)), len(own) - n + 1)):
            owners.setdefault(tuple(own[k : k + n]), set()).add(item_id)
    table = np.full((len(owners), n), -1, np.int64)
    for row, phrase in zip(table, owners):
        row[: len(phrase)] = phrase
    return Phrases(vocabulary, table, (table >= 0).sum(axis=1), [sorted(x for x in v if x is not None) for v in owners.values()])


class FmIndex:
    """Word-level FM-index of one text: Burrows-Wheeler transform with wavelet-matrix ranks.

    Symbol 0 separates passages; no phrase crosses it.
    """

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        last = text[order - 1]  # the text starts with a separator, so this wraps to its last one
        self.before = np.searchsorted(np.sort(text), np.arange(int(text.max(initial=0)) + 2))
        self.bits, level = [], last
        for bit in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            ones = (level >> bit) & 1
            self.bits.append((bit, np.r_[0, np.cumsum(ones)], level.size - int(ones.sum())))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        self.last = last
        # Every few suffix positions are stored, and those next to a separator, where walks must end.
        stored = (order % _SAMPLE == 0) | (last == 0)
        self.stored, self.places = stored, np.r_[0, np.cumsum(stored)]
        self.positions = order[stored]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.bits:
            one = (symbol >> bit) & 1 == 1
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that start with each phrase, by backward search."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.last.size)
        top, live = self.before.size - 2, np.arange(len(phrases))
        for k in range(phrases.shape[1]):
            going = live[lengths[live] > k]
            symbol = phrases[going, lengths[going] - 1 - k]
            known = symbol <= top
            high[going[~known]] = low[going[~known]]
            going, symbol = going[known], symbol[known]
            low[going] = self.before[symbol] + self.rank(symbol, low[going])
            high[going] = self.before[symbol] + self.rank(symbol, high[going])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step back to the nearest stored one."""
        found, steps, open_rows = np.zeros(rows.size, np.int64), 0, np.arange(rows.size)
        rows = rows.copy()
        while open_rows.size:
            at = rows[open_rows]
            done = self.stored[at]
            found[open_rows[done]] = self.positions[self.places[at[done]]] + steps
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.last[at]
            rows[open_rows] = self.before[symbol] + self.rank(symbol, at)
            steps += 1
        return found


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling. Separators are smallest and differ by position."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text + int(gaps.sum()))
    step = 1
    while True:
        after = np.r_[rank[step:] + 1, np.zeros(min(step, rank.size), np.int64)]
        key = rank * (int(rank.max(initial=0)) + 2 + text.size) + after
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == text.size - 1:
            return order
        step *= 2


def _marker(block, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = block.value
        for batch in batches:
            for chunk in H.chunks(batch, text_col, SHARD_BYTES):
                yield _mark(chunk, text_col, phrases)

    return run


def _mark(chunk: pa.RecordBatch, text_col: str, phrases: Phrases) -> pa.RecordBatch:
    data, offsets = H.flat(chunk.column(text_col))
    hashes, owner, starts, ends = H.words(data, offsets, H.ALPHANUMERIC)
    n_words = np.bincount(owner, minlength=chunk.num_rows)
    earlier = chunk.column("spans"), chunk.column("items")
    hit = np.zeros(hashes.size + 1, np.int64)
    pairs: set[tuple[int, object]] = set()
    for doc, spans in _filled(earlier[0]):  # what earlier blocks of the benchmark found
        for span in spans:
            a, b = np.searchsorted(starts, [offsets[doc] + span["start"], offsets[doc] + span["stop"]])
            hit[a] += 1
            hit[b] -= 1
    pairs.update((doc, item) for doc, items in _filled(earlier[1]) for item in items)

    if len(phrases.lengths) and hashes.size:
        text, place = _passages(hashes, owner, phrases)
        if text.size:
            index = FmIndex(text)
            low, high = index.search(phrases.symbols, phrases.lengths)
            which = np.repeat(np.arange(low.size), high - low)
            rows = np.arange(which.size) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
            first = place[index.locate(rows)]
            np.add.at(hit, first, 1)
            np.add.at(hit, first + phrases.lengths[which], -1)
            for doc, phrase in set(zip(owner[first].tolist(), which.tolist())):
                pairs.update((doc, item) for item in phrases.owners[phrase])

    inside = np.cumsum(hit[:-1]) > 0
    change = np.r_[True, owner[1:] != owner[:-1]] if owner.size else np.zeros(0, bool)
    begin = np.flatnonzero(inside & (change | ~np.r_[False, inside[:-1]])) if owner.size else np.zeros(0, np.int64)
    end = np.flatnonzero(inside & (np.r_[change[1:], True] | ~np.r_[inside[1:], False])) if owner.size else begin
    spans: list[list] = [[] for _ in range(chunk.num_rows)]
    for doc, a, b in zip(owner[begin].tolist(), starts[begin].tolist(), ends[end].tolist()):
        spans[doc].append({"start": a - int(offsets[doc]), "stop": b - int(offsets[doc])})
    items: list[list] = [[] for _ in range(chunk.num_rows)]
    for doc, item in sorted(pairs):
        items[doc].append(item)
    new = {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(np.bincount(owner[inside], minlength=chunk.num_rows), pa.int64()),
           "items": pa.array(items, chunk.schema.field("items").type), "spans": pa.array(spans, chunk.schema.field("spans").type)}
    return pa.RecordBatch.from_arrays([new.get(name, chunk.column(i)) for i, name in enumerate(chunk.schema.names)], names=chunk.schema.names)


def _filled(lists: pa.Array) -> Iterator[tuple[int, list]]:
    if lists.null_count < len(lists):
        yield from ((i, x) for i, x in enumerate(lists.to_pylist()) if x)


def _passages(hashes: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Runs of benchmark words long enough for a phrase, with a separator before each and at the end.

    Returns their symbols, and the word number of each.
    """
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), phrases.vocabulary.size - 1)
    known = phrases.vocabulary[at] == hashes
    edge = np.r_[True, owner[1:] != owner[:-1]]
    begin = np.flatnonzero(known & (edge | ~np.r_[False, known[:-1]]))
    end = np.flatnonzero(known & (np.r_[edge[1:], True] | ~np.r_[known[1:], False])) + 1
    long = end - begin >= phrases.lengths.min()
    begin, sizes = begin[long], (end - begin)[long] + 1
    if not begin.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    offset = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(offset - begin + 1, sizes)
    text = at[np.maximum(place, 0)] + 1
    text[offset] = 0
    return np.r_[text, 0], np.r_[place, -1]
