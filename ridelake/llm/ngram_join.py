"""Groups of texts whose word n-gram sets have a Jaccard similarity of at least a threshold.

Prefix filtering: order the n-grams of every set alike, rarest first. Two sets
that are similar enough then share an n-gram among the first few of each, so
joining on those prefixes finds every such pair. Size, position and suffix
bounds discard most candidates before the sets themselves are compared, once
per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import cell_counts
from ridelake.llm import hashed_text as H
from ridelake.llm.components import link_buckets, shared_only
from ridelake.operators.relational import checked_broadcast, reliable_checkpoint

# Counters for n-gram frequencies. More of them tell rare n-grams apart better; the result stays the same.
COUNTERS = 1 << 22
_SUFFIX_RANGES = 16
_PARITY_BITS = 512


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Words end at ASCII white space, A-Z counts as a-z, and a text of fewer than
    ``n`` words is one shingle. Two texts link when ``100 * shared >= percent *
    all`` shingles; ``component_id`` is the smallest id reachable by links, the
    row's own id if there are none. NULL, empty and blank texts have no
    shingles and link with nothing. Equal sets are handled as one, so exact
    copies cost no comparisons, and every row of a repeated id gets its own
    text's result. Needs a checkpoint folder.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession

    profile = reliable_checkpoint(docs.mapInArrow(_profiler(n), f"id {dict(docs.dtypes)['id']}, size int, key long, ranges array<int>, parity array<bigint>, part int, counts binary"))
    sets = profile.where("part is null").select("id", "size", "key", "ranges", "parity")
    levels = spark.sparkContext.broadcast(_levels(profile.where("part is not null").select("part", "counts")))

    prefixes = docs.select("text").mapInArrow(_prefixer(n, percent, levels), "bucket long, id long, size int, place int")
    shared = prefixes.repartition("bucket").sortWithinPartitions("bucket", "size", "id")
    shared = reliable_checkpoint(shared.mapInArrow(_without_chance_meetings(percent), prefixes.schema))

    first = reliable_checkpoint(sets.where("size > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("ranges").alias("ranges"), F.first("parity").alias("parity")))

    def may_link(x: str, y: str) -> F.Column:
        x, y = ([F.col(f"{row}.{c}").cast("long") for c in ("size", "place")] for row in (x, y))
        return _may_link(x, y, F.least, F.greatest, percent)

    def alike(x: str, y: str) -> F.Column:
        """Bound what two sets share by their counts in each range of values and by their parities.

        Each bit in which the parities differ stands for at least one n-gram that only one of the sets holds.
        """
        shared = " + ".join(f"least({x}.ranges[{i}], {y}.ranges[{i}])" for i in range(_SUFFIX_RANGES))
        apart = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(_PARITY_BITS // 64))
        both = f"({x}.size + {y}.size)"
        return F.expr(f"({apart}) * {100 + percent}L <= {both} * {100 - percent}L and ({shared}) * {100 + percent}L >= {both} * {percent}L")

    def verify(pairs: DataFrame) -> DataFrame:
        """Compare the sets of the pairs that the bounds leave."""
        bounds = F.struct("size", "ranges", "parity")
        pairs = pairs.join(first.select(F.col("key").alias("a"), bounds.alias("p")), "a").join(first.select(F.col("key").alias("b"), bounds.alias("q")), "b")
        pairs = reliable_checkpoint(pairs.where(alike("p", "q")).select("a", "b"))
        keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
        needed = reliable_checkpoint(first.join(keys, "key").select("id").distinct())
        members = docs.join(checked_broadcast(needed), "id").select("text").mapInArrow(_packed_texts(n), "key long, packed binary").dropDuplicates(["key"])
        both = pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b")
        return both.mapInArrow(_similar_only(n, percent), pairs.schema)

    groups = link_buckets(shared, may_link, verify, first.select(F.col("key").alias("id"), "ranges", "parity"), alike)
    found = first.join(groups.withColumnRenamed("id", "key"), "key", "left").select(
        "key", "id", F.coalesce("component", "key").alias("component"))
    lowest = found.groupBy("component").agg(F.min("id").alias("lowest"))
    found = found.join(lowest, "component").select("key", "lowest")
    return sets.join(found, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id"))


def _may_link(x, y, least, greatest, percent: int):
    """Size bound, then the most that two sets can share if this is the first n-gram they share.

    ``x`` and ``y`` are the size of a set and the place of the n-gram in it, as columns or arrays.
    Similar sets pass in the bucket of their first shared n-gram; later ones need not let them through.
    """
    (size, place), (other, there) = x, y
    most = least(size - place, other - there)
    return (least(size, other) * 100 >= greatest(size, other) * percent) & (most * (100 + percent) >= (size + other) * percent)


def _without_chance_meetings(percent: int):
    """Of rows sorted by bucket, drop the buckets of a single set, and those of just two that cannot be similar; most are such.

    The first and last bucket of a batch may go on in another one and stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared_only(batches):
            bucket, size, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("bucket", "size", "place"))
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if bucket.size else np.zeros(0, np.int64)
            one = starts[1:-1][np.diff(starts)[1:] == 2]
            other = one + 1
            apart = ~_may_link((size[one], place[one]), (size[other], place[other]), np.minimum, np.maximum, percent)
            keep = np.ones(bucket.size, bool)
            keep[one[apart]] = keep[other[apart]] = False
            yield batch.filter(pa.array(keep))

    return run


def _keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets have equal names."""
    sums = np.r_[np.uint64(0), np.cumsum(H.mix(values + np.uint64(7)), dtype=np.uint64)]
    return H.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _profiler(n: int):
    """Emit size and name of each set, and at the end how often the task saw the n-grams of each counter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, kind = np.zeros(COUNTERS, np.int64), pa.int64()
        for batch in batches:
            kind, slots = batch.column("id").type, []
            for chunk in H.chunks(batch, "text"):
                values, bounds = H.shingle_sets(chunk.column("text"), n)
                slots.append((values % np.uint64(COUNTERS)).astype(np.int32))
                size = np.diff(bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays([chunk.column("id"), pa.array(size), pa.array(_keys(values, bounds)), _ranges(values, bounds), _parity(values, bounds),
                                                  pa.nulls(chunk.num_rows, pa.int32()), pa.nulls(chunk.num_rows, pa.binary())],
                                                 names=["id", "size", "key", "ranges", "parity", "part", "counts"])
            if slots:
                seen += np.bincount(np.concatenate(slots), minlength=COUNTERS)
        if seen.any():
            parts = cell_counts.packed(seen)
            none = [pa.nulls(parts.num_rows, t) for t in (kind, pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*none, *parts.columns], names=["id", "size", "key", "ranges", "parity", "part", "counts"])

    return run


def _levels(counts: DataFrame) -> np.ndarray:
    """How common each counter's n-grams are over all texts, in 256 levels."""
    return cell_counts.total(counts, COUNTERS, lambda sums: np.minimum(255, np.log1p(sums) * 8), np.uint8)


def _prefixer(n: int, percent: int, levels):
    """Emit the rarest n-grams of each set: as many as must hold one shared with any similar set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for chunk in H.all_chunks(batches, "text"):
            values, bounds = H.shingle_sets(chunk.column("text"), n)
            ranked = (levels.value[(values % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(55)) | (values >> np.uint64(9))
            keys, sizes = _keys(values, bounds), np.diff(bounds)
            lengths = np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)
            for i, (a, b, key) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), keys.tolist())):
                if key in known:  # a copy that this task has met already adds nothing
                    lengths[i] = 0
                else:
                    ranked[a:b].sort()
                    if len(known) < 1_000_000:
                        known.add(key)
            place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranked[np.repeat(bounds[:-1], lengths) + place].view(np.int64)), pa.array(np.repeat(keys, lengths)),
                 pa.array(np.repeat(sizes, lengths).astype(np.int32)), pa.array(place.astype(np.int32))], names=["bucket", "id", "size", "place"])

    return run


def _ranges(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """How many of each set's n-grams fall into each of a few ranges of values."""
    n = len(bounds) - 1
    cells = np.repeat(np.arange(n), np.diff(bounds)) * _SUFFIX_RANGES + (values >> np.uint64(60)).astype(np.int64)
    counts = np.bincount(cells, minlength=n * _SUFFIX_RANGES).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, counts.size + 1, _SUFFIX_RANGES), pa.int32()), pa.array(counts))


def _parity(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its n-grams falls on each of a few bits."""
    n = len(bounds) - 1
    cells = np.repeat(np.arange(n), np.diff(bounds)) * _PARITY_BITS + ((values >> np.uint64(20)) % np.uint64(_PARITY_BITS)).astype(np.int64)
    odd = np.packbits(np.bincount(cells, minlength=n * _PARITY_BITS) & 1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, odd.size + 1, _PARITY_BITS // 64), pa.int32()), pa.array(odd))


def _packed_texts(n: int):
    """Emit each text compressed, which takes a third of the space of its set, under the name of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in H.all_chunks(batches, "text"):
            keys = _keys(*H.shingle_sets(chunk.column("text"), n))
            packed = [zlib.compress((text or "").encode()) for text in chunk.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(packed, pa.binary())], names=["key", "packed"])

    return run


def _similar_only(n: int, percent: int):
    """Of pairs with both texts, keep those whose sets are similar enough."""

    def similar(x: bytes, y: bytes) -> bool:
        values, bounds = H.shingle_sets(pa.array([zlib.decompress(x), zlib.decompress(y)], pa.binary()).cast(pa.string()), n)
        shared = values.size - np.unique(values).size
        return shared * (100 + percent) >= int(bounds[-1]) * percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run
