"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

An edit of one word alters at most two word pairs, so two similar lines share one
of their rarest pairs as soon as each brings two more than the allowed edits can
alter. Joining on these pairs finds all similar lines, whatever their length.
Candidates are verified by edit similarity, and each connected group keeps one
occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import cell_counts
from ridelake.llm import hashed_text as H
from ridelake.llm.components import link_buckets
from ridelake.operators.relational import checked_broadcast, reliable_checkpoint

# Counters that tell common word pairs from rare ones; their number changes the work, not the result.
CELLS = 1 << 20
# Up to this size, the rows of a bucket are compared at once; larger buckets are kept whole.
_SMALL_BUCKET = 32
# Word pairs are compared in so many turns, and only one turn's are on disk at a time.
_TURNS = 2
# Pairs of lines that are verified at once, at least.
_LEAST_PAIRS = 100_000


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, ``text`` without repeated lines, ``n_lines`` and ``n_removed``.

    A line is normalised to its words in lower case (ASCII white space and case).
    Lines without words always stay. Lines of equal words link, however short;
    text without white space, as in Chinese, is one word. Two other lines link when
    an edit of at most ``100 - percent`` percent of the longer one's words makes
    them equal; all such lines are found if ``percent`` is 50 or more. Of each connected group the
    occurrence with the smallest id, then place, stays, NULL ids last; the
    others go. NULL texts stay NULL with no lines. Repeated rows (same id and
    text) count as one and get the same result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    kind = dict(docs.dtypes)["id"]
    lines = reliable_checkpoint(docs.mapInArrow(_line_hashes, f"id {kind}, row long, place int, key long"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "place")
    distinct = reliable_checkpoint(lines.groupBy("key").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")))

    common = cell_counts.total(docs.select("text").mapInArrow(_pair_counts, cell_counts.SCHEMA), CELLS)
    common = docs.sparkSession.sparkContext.broadcast(common)
    turns = []
    for turn in range(_TURNS):
        rows = docs.select("text").mapInArrow(_rare_pairs(100 - percent, common, turn), "bucket long, id long, size int, parity long")
        close = rows.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(_close_only(100 - percent), rows.schema)
        turns.append(reliable_checkpoint(close))
    close = reduce(DataFrame.union, turns)
    needed = close.select(F.col("id").alias("key")).distinct().join(distinct.select("key", "first"), "key").select("key", F.col("first.row").alias("row"))
    needed = reliable_checkpoint(needed)
    sources = docs.join(checked_broadcast(needed.select("row").distinct()), "row").select("text")
    texts = sources.mapInArrow(_line_texts, "key long, line string").join(checked_broadcast(needed.select("key")), "key")
    texts = reliable_checkpoint(texts.dropDuplicates(["key"]))
    at_once = max(texts.count(), _LEAST_PAIRS)

    def may_link(x: str, y: str) -> F.Column:
        edits = f"floor(greatest({x}.size, {y}.size) * {100 - percent} / 100)"
        return F.expr(f"abs({x}.size - {y}.size) <= {edits} and bit_count({x}.parity ^ {y}.parity) <= 2 * {edits}")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("x")), "a").join(
            texts.select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
        edits = f"cast(floor(greatest(length(x), length(y)) * {100 - percent} / 100) as int)"
        return both.where(F.expr(f"levenshtein(x, y, {edits}) >= 0")).select("a", "b")

    def verify(pairs: DataFrame) -> DataFrame:
        # A line stands in many pairs, so only about as many as there are lines carry their texts at a time.
        pairs = reliable_checkpoint(pairs)
        turns = -(-pairs.count() // at_once) or 1
        turn = F.pmod(F.xxhash64("a", "b"), F.lit(turns))
        return reduce(DataFrame.union, [reliable_checkpoint(similar(pairs.where(turn == i))) for i in range(turns)])

    groups = link_buckets(close, may_link, verify).withColumnRenamed("id", "key")
    # Only lines that occur again or belong to a group can go.
    distinct = distinct.join(groups, "key", "left")
    repeated = distinct.where("n > 1 or component is not null").withColumn("component", F.coalesce("component", "key"))
    firsts = repeated.groupBy("component").agg(F.min("first").alias("first"))
    kept = reliable_checkpoint(repeated.join(firsts.withColumnRenamed("first", "kept"), "component").select("key", "kept"))
    gone = lines.join(checked_broadcast(kept), "key").where(~place.eqNullSafe(F.col("kept")))
    gone = reliable_checkpoint(gone.groupBy("row").agg(F.collect_set("place").alias("gone")))
    out = docs.join(checked_broadcast(gone), "row", "left")
    split = F.split("text", "\n", -1)
    left = F.filter(split, lambda line, i: ~F.array_contains("gone", i))
    return out.select(F.col("id").alias(id_col), F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                      F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
                      F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def _lines(text: pa.Array) -> tuple[np.ndarray, ...]:
    """Hashes of the words of all lines, and of each line with words: its text, place, first word, number of words and key."""
    data, offsets = H.flat(text)
    feeds = np.flatnonzero(data == 10)
    starts = np.r_[offsets[:-1], feeds + 1]
    owner = np.r_[np.arange(len(text)), np.searchsorted(offsets, feeds, side="right") - 1]
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    place = np.arange(len(starts)) - np.searchsorted(owner, owner)
    hashes, line, _, _ = H.words(data, np.r_[starts, data.size], H.SPACED)
    sizes = np.bincount(line, minlength=len(starts))
    begins = np.cumsum(sizes) - sizes
    use = np.flatnonzero(sizes)
    at = np.arange(hashes.size) - np.repeat(begins, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, np.uint64(0x9E3779B97F4A7C15)))
    sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[at], dtype=np.uint64)]
    keys = H.mix(sums[begins[use] + sizes[use]] - sums[begins[use]] + sizes[use].astype(np.uint64)).view(np.int64)
    return hashes, owner[use], place[use], begins[use], sizes[use], keys


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in H.all_chunks(batches, "text"):
        _, owner, place, _, _, keys = _lines(chunk.column("text"))
        take = pa.array(owner)
        yield pa.RecordBatch.from_arrays([chunk.column("id").take(take), chunk.column("row").take(take), pa.array(place, pa.int32()), pa.array(keys)],
                                         names=["id", "row", "place", "key"])


def _word_pairs(text: pa.Array) -> tuple[np.ndarray, ...]:
    """Of each different line: word hashes, word pairs (the last word pairs with the end), line number of both, number of words and key."""
    hashes, _, _, begins, sizes, keys = _lines(text)
    keys, first = np.unique(keys, return_index=True)
    begins, sizes = begins[first], sizes[first]
    line = np.repeat(np.arange(keys.size), sizes)
    ends = np.cumsum(sizes)
    at = np.arange(line.size) + np.repeat(begins - ends + sizes, sizes)
    own = hashes[at]
    after = np.roll(own, -1)
    after[ends - 1] = 0
    return own, H.mix(own * np.uint64(3) + after), line, sizes, keys


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS, np.int64)
    for chunk in H.all_chunks(batches, "text"):
        pairs = _word_pairs(chunk.column("text"))[1]
        total += np.bincount((pairs % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    yield cell_counts.packed(total)


def _rare_pairs(edited: int, common, turn: int):
    """A row for each of a line's rarest word pairs that is due in this turn; all turns have as many as similar lines need to have one in common.

    ``parity`` has a bit for the words of each of 64 kinds that occur an odd number of times; an edit flips two at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in H.all_chunks(batches, "text"):
            own, pairs, line, sizes, keys = _word_pairs(chunk.column("text"))
            odd = np.bincount(line * 64 + (own >> np.uint64(58)).astype(np.int64), minlength=64 * keys.size).reshape(-1, 64) % 2
            parity = np.packbits(odd.astype(bool), axis=1).view(np.int64).ravel()
            # The second occurrence of a pair in a line counts as another pair, and so on.
            order = np.lexsort((pairs, line))
            pairs = pairs[order]
            new = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (line[1:] != line[:-1])][: pairs.size])
            again = np.arange(pairs.size) - np.repeat(new, np.diff(np.r_[new, pairs.size]))
            count = common.value[(pairs % np.uint64(CELLS)).astype(np.int64)]
            pairs = H.mix(pairs + again.astype(np.uint64))
            order = np.lexsort((pairs, count, line))
            rank = np.arange(line.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            # The longer of two lines may allow one edit more, which then adds a word and alters one pair of the shorter.
            most = np.where((sizes + 1) * edited >= 100, 2 * (sizes * edited // 100) + 2, 0)
            pairs = pairs[order]
            use = (rank < most[line]) & (pairs % np.uint64(_TURNS) == turn)
            line, pairs = line[use], pairs[use]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(keys[line]), pa.array(sizes[line], pa.int32()), pa.array(parity[line])],
                                             names=["bucket", "id", "size", "parity"])

    return run


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each line with a single character for each word, so that editing characters means editing words."""
    for chunk in H.all_chunks(batches, "text"):
        hashes, _, _, begins, sizes, keys = _lines(chunk.column("text"))
        letters = (hashes % np.uint64(1 << 20)).astype("<u4") + np.uint32(0x10000)
        texts = [letters[a : a + n].tobytes().decode("utf-32-le") for a, n in zip(begins.tolist(), sizes.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(texts, pa.string())], names=["key", "line"])


def _close_only(edited: int):
    """Of rows sorted by bucket and id, keep each once, and drop those that no other row in their bucket can be similar to.

    Buckets too large to tell stay whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large, last_id = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, ids = batch.column("bucket").to_numpy(), batch.column("id").to_numpy()
            new = np.r_[(bucket[0], ids[0]) != last_id, (bucket[1:] != bucket[:-1]) | (ids[1:] != ids[:-1])]
            last_id, batch = (bucket[-1], ids[-1]), batch.filter(pa.array(new))
            table = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            bucket, parity, size = (table.column(c).to_numpy() for c in ("bucket", "parity", "size"))
            keep = np.zeros(table.num_rows, bool) if large is None else bucket == large
            for lag in range(1, min(_SMALL_BUCKET, table.num_rows)):
                at = np.flatnonzero(bucket[lag:] == bucket[:-lag])
                if not at.size:
                    break
                if lag < _SMALL_BUCKET - 1:
                    edits = np.maximum(size[at], size[at + lag]).astype(np.int64) * edited // 100
                    at = at[(np.abs(size[at] - size[at + lag]) <= edits) & (np.bitwise_count((parity[at] ^ parity[at + lag]).view(np.uint64)) <= 2 * edits)]
                keep[at] = keep[at + lag] = True
            # The last rows may have close ones in the next batch, so they are decided there or kept.
            last = int(np.searchsorted(bucket, bucket[-1]))
            if bucket[-1] == large or table.num_rows - last >= _SMALL_BUCKET:
                keep[last:], large, held = True, bucket[-1], None
            else:
                keep[last:], held = False, table.slice(last)
            yield table.filter(pa.array(keep))
        if held is not None and held.num_rows > 1:
            yield held

    return run
