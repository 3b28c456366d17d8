"""Phrases whose words keep together, by sorting the places where each begins.

Every place of a text begins a sequence of up to the longest phrase's words, cut
where it would be too rare for any phrase. Equal sequences are added up and dealt
over the cluster by range of their leading words, and each task sorts pointers to
its own with a three-way quicksort, one word deeper at a time: the places left
equal to the pivot are the occurrences of a phrase, and parts with too few of
them are abandoned unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm import hashed_text as H
from ridelake.operators.relational import reliable_checkpoint

UNKNOWN = "und"
_CHUNK = 4 << 20  # text bytes within which equal sequences are added up at once
_TASK_ROWS = 1_000_000  # sequences that one task sorts
_PLACES = 1 << 22  # places that a task counts before it hands them on
_CELLS = 1 << 26  # bits that mark the sequences of a length which may be frequent
_BITMAP = 1 << 15  # bits of one bitmap in Spark

# Characters that end a piece of text, and the bytes of words within pieces.
_ENDS = bytes(b in b".,;:!?\n\v\f\r" for b in range(256))
_LETTERS = bytes(b not in b" \t.,;:!?\n\v\f\r" for b in range(256))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 inside: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts occur together most faithfully.

    A phrase has 2 to ``longest`` words of one piece of text and at least ``least``
    occurrences (``a``). Cut into two parts that occur ``l`` and ``r`` times, it
    scores a^2 / (l * r) in millionths; its lowest-scoring cut counts. A phrase
    goes if a longer one holds it and occurs at least ``inside`` percent as often.
    ``rank`` orders the ``top`` phrases left by score, frequency and text. ``n``
    is the number of words of the language. Documents without language are
    ``und``; NULL texts have no words.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    places = reliable_checkpoint(begun_sequences(rows, longest, least))
    counts = reliable_checkpoint(phrase_counts(places, longest, least))
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    for part, times in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(times)), ["lang", part]).drop(part)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(_millionths("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
    held = phrases.where(F.size("words") > 2).select("lang", F.col("n").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")).alias("phrase"))
    scored = scored.join(held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    table = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    table = table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))
    sizes = places.groupBy("lang").agg(F.sum("n").alias("n"))
    return table.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def begun_sequences(rows: DataFrame, longest: int, least: int) -> DataFrame:
    """The sequences of words begun at all places of the texts, and how often: ``lang``, ``phrase`` and ``n``.

    A sequence ends with its piece of text, and where it would occur fewer than
    ``least`` times. Frequent sequences are marked one length after the other, each
    in a bitmap of fixed size; a rare one that shares a frequent one's bit is
    merely kept. Places of rare words begin a sequence without words.
    """
    marks: list[np.ndarray] = []
    for _ in range(longest):
        shared = rows.sparkSession.sparkContext.broadcast(marks)
        cells = rows.mapInArrow(_cell_counts(shared), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        bits = cells.groupBy(F.expr(f"cell div {_BITMAP}").alias("part")).agg(F.bitmap_construct_agg(F.col("cell") % _BITMAP).alias("bits"))
        frequent = np.zeros((_CELLS // _BITMAP, _BITMAP // 8), np.uint8)
        for row in bits.collect():
            frequent[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        marks = [*marks, frequent.ravel()]
    shared = rows.sparkSession.sparkContext.broadcast(marks)
    return rows.mapInArrow(_sequences(shared), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(places: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences of every phrase of up to ``longest`` words that has at least ``least``: ``lang``, ``phrase`` and ``n``."""
    tasks = max(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), places.count() // _TASK_ROWS + 1)
    dealt = places.where("phrase <> ''").repartitionByRange(tasks, "lang", F.split("phrase", " "))
    # A phrase at the edge of a task's range may go on in the next one.
    found = dealt.mapInArrow(_sorter(longest, least), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Three-way quicksort of pointers to the rows of ``keys``, one column deeper after each equal part.

    Yields a row of every group that shares its first columns, their number and
    the group's weight, if that is at least ``least`` or the group holds the first
    or last row in order. A negative key ends a row. Parts that can hold no such
    group are left unsorted.
    """
    edges = np.zeros(len(keys), bool)
    for pick in (np.min, np.max):
        rows = np.arange(len(keys))
        for column in keys.T:
            rows = rows[column[rows] == pick(column[rows])] if rows.size else rows
        edges[rows] = True
    parts = [(np.arange(len(keys)), 0)]
    while parts:
        rows, depth = parts.pop()
        if weights[rows].sum() < least and not edges[rows].any():
            continue
        own = keys[rows, depth]
        pivot = own[own.size // 2]
        equal = rows[own == pivot]
        parts += [(part, depth) for part in (rows[own < pivot], rows[own > pivot]) if part.size]
        if pivot >= 0:
            weight = int(weights[equal].sum())
            if weight >= least or edges[equal].any():
                yield int(equal[0]), depth + 1, weight
                if depth + 1 < keys.shape[1]:
                    parts.append((equal, depth + 1))


def _millionths(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a^2 / (left * right)), exactly, for counts below 10^15."""
    return F.expr(f"(cast({a} as decimal(15)) * cast({a} as decimal(15)) * 1000000bd) div (cast({left} as decimal(15)) * cast({right} as decimal(15)))")


def _words(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, row, first byte, end byte and piece of every word, the texts' bytes, and a hash of each row's language."""
    data, offsets = H.flat(chunk.column("text"))
    hashes, owner, starts, ends = H.words(data, offsets, _LETTERS)
    breaks = np.cumsum(np.frombuffer(data.tobytes().translate(_ENDS), np.uint8), dtype=np.int64)
    piece = (breaks[starts] if starts.size else starts) + owner  # texts and pieces both only move on
    lang, tongue_offsets = H.flat(chunk.column("lang"))
    tongue = np.zeros(chunk.num_rows, np.uint64)
    names, _, begins, _ = H.words(lang, tongue_offsets, bytes([1]) * 256, fold=False)
    tongue[np.searchsorted(tongue_offsets, begins, side="right") - 1] = names
    return hashes, owner, starts, ends, piece, data, tongue


def _begun(hashes: np.ndarray, owner: np.ndarray, piece: np.ndarray, tongue: np.ndarray, marks: list[np.ndarray]):
    """Length and key of the longest marked sequence at each place, and the cells of the next longer ones worth counting."""
    # Weighted, as the word "en" in a text of "de" is not the word "de" in a text of "en".
    on, key = np.ones(hashes.size, bool), H.mix(tongue[owner] * np.uint64(3) + hashes)
    length, longest_key = np.zeros(hashes.size, np.int64), tongue[owner]
    for k, bits in enumerate(marks, 1):
        cells = (key % np.uint64(_CELLS)).astype(np.int64)
        on &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        length[on], longest_key[on] = k, key[on]
        # One word more, if the sequence that begins with the next word is marked as well.
        on = np.r_[on[:-1] & on[1:] & (piece[1:] == piece[:-1]), np.zeros(min(1, on.size), bool)]
        at = np.flatnonzero(on)
        key[at] = H.mix(key[at] * np.uint64(3) + hashes[at + k])
    return length, longest_key, (key[on] % np.uint64(_CELLS)).astype(np.int32)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from H.chunks(batch, "text", _CHUNK)


def _cell_counts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        for chunk in _chunks(batches):
            hashes, owner, _, _, piece, _, tongue = _words(chunk)
            seen.append(_begun(hashes, owner, piece, tongue, shared.value)[2])
            if sum(x.size for x in seen) > _PLACES:
                yield _summed(seen)
                seen = []
        if seen:
            yield _summed(seen)

    return run


def _summed(cells: list[np.ndarray]) -> pa.RecordBatch:
    distinct, n = np.unique(np.concatenate(cells), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.astype(np.int64)), pa.array(n, pa.int64())], names=["cell", "n"])


def _sequences(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            hashes, owner, starts, ends, piece, data, tongue = _words(chunk)
            length, key, _ = _begun(hashes, owner, piece, tongue, shared.value)
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            sizes = length[first]
            ends_at = np.cumsum(sizes)
            place = np.repeat(first, sizes) + np.arange(int(sizes.sum())) - np.repeat(ends_at - sizes, sizes)
            lang = chunk.column("lang").take(pa.array(owner[first]))
            yield _joined(lang, ends_at, _texts(data, starts, ends, hashes, place), n)

    return run


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, place: np.ndarray) -> pa.Array:
    """The words at the given places, with A-Z as a-z."""
    _, at, which = np.unique(hashes[place], return_index=True, return_inverse=True)
    raw = data.tobytes()
    distinct = [raw[a:b].lower().decode() for a, b in zip(starts[place[at]].tolist(), ends[place[at]].tolist())]
    return pa.array(distinct, pa.string()).take(pa.array(which))


def _sorter(longest: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        lang, phrase = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (rows.column("lang"), rows.column("phrase")))
        words = pc.split_pattern(phrase, " ")
        texts, sizes = words.flatten(), pc.list_value_length(words).to_numpy()
        begins = np.cumsum(sizes) - sizes
        keys = np.full((len(words), 1 + longest), -1, np.int32)
        keys[:, 0] = _order(lang)
        row = np.repeat(np.arange(sizes.size), sizes)
        keys[row, 1 + np.arange(row.size) - begins[row]] = _order(texts)
        found = np.array([x for x in equal_parts(keys, rows.column("n").to_numpy(), least) if x[1] > 1], np.int64).reshape(-1, 3)
        first, length = found[:, 0], found[:, 1] - 1
        ends = np.cumsum(length)
        place = np.repeat(begins[first] - ends + length, length) + np.arange(int(length.sum()))
        yield _joined(lang.take(pa.array(first)), ends, texts.take(pa.array(place)), found[:, 2])

    return run


def _joined(lang: pa.Array, ends: np.ndarray, words: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """Rows of a phrase each, from all their words and where each phrase ends among them."""
    phrase = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), words), " ")
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(n, pa.int64())], names=["lang", "phrase", "n"])


def _order(texts: pa.Array) -> np.ndarray:
    """The place of each text among the distinct ones in byte order."""
    coded = texts.dictionary_encode()
    places = np.empty(len(coded.dictionary), np.int32)
    places[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(places.size)
    return places[coded.indices.to_numpy()]
