"""Cut texts into contiguous shards so that the largest shard is as small as possible.

Equal texts stay together and count as one unit. Units are ordered by a hash of
their text; the smallest capacity with which a greedy fill needs no more than
the wanted number of shards is found by binary search. The search runs on sums
of sizes over ranges of hash values; ranges that could hold a cut are split
further by Spark until the answer is exact, so no list of units is ever gathered.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.relational import reliable_checkpoint

# Leading hash bits that tell the first ranges apart, and how many more each closer look takes.
_FIRST_BITS, _MORE_BITS, _HASH_BITS = 12, 6, 63


class _Cell(NamedTuple):
    """The units whose hashes share their leading bits: the first and last hash, and the sum of sizes."""

    first: int
    last: int
    size: int
    bits: int

    @property
    def closed(self) -> bool:
        return self.first == self.last


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; NULL counts as an empty text.
    Shards are numbered from 0 and slots from 0 without gaps within each shard,
    in hash and then id order. No assignment that keeps equal texts together
    and their hash order has a smaller largest shard. An empty table gives no
    rows, and fewer distinct texts than shards leave the last shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = reliable_checkpoint(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.shiftrightunsigned(F.xxhash64(text), 1).alias("hash")))
    cuts = _cuts(rows, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("hash") > F.lit(cut)).cast("int")
    return _with_slots(rows.withColumn("shard", shard)).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def _cuts(rows: DataFrame, shards: int) -> list[int]:
    """The last hash of every shard but the last."""
    cells = _sums(rows, _FIRST_BITS)
    while cells:
        ends = list(accumulate(c.size for c in cells))
        low, high = (_least_capacity(cells, ends, shards, hopeful) for hopeful in (True, False))
        if low == high:
            return [cells[bisect_right(ends, end) - 1].last for end in _fill(cells, ends, high, shards, False)[:-1]]
        # Only cells where a cut can fall at a capacity between the two need a closer look.
        look = set()
        for least, most in zip(_fill(cells, ends, low, shards, False), _fill(cells, ends, high, shards, True)):
            look.update(c for c in cells[bisect_right(ends, least) : bisect_right(ends, most) + 1] if not c.closed)
        finer = [c for bits in sorted({c.bits for c in look}) for c in _sums(rows, bits + _MORE_BITS, [c for c in look if c.bits == bits])]
        cells = sorted([c for c in cells if c not in look] + finer)
    return []


def _sums(rows: DataFrame, bits: int, inside: list[_Cell] | None = None) -> list[_Cell]:
    """Sums of sizes by the leading bits of the hash, over all rows or those of some coarser cells."""
    bits = min(bits, _HASH_BITS)
    if inside is not None:
        shift = _HASH_BITS - inside[0].bits
        wanted = rows.sparkSession.createDataFrame([(c.first >> shift,) for c in inside], "above long")
        rows = rows.withColumn("above", F.shiftright("hash", shift)).join(F.broadcast(wanted), "above")
    found = rows.groupBy(F.shiftright("hash", _HASH_BITS - bits).alias("cell")).agg(F.min("hash"), F.max("hash"), F.sum("size"))
    return sorted(_Cell(first, last, size, bits) for _, first, last, size in found.collect())


def _fill(cells: list[_Cell], ends: list[int], capacity: int, shards: int, hopeful: bool) -> list[int]:
    """Where each shard ends if it takes as much as fits, as sizes up to there.

    What lies inside an open cell is unknown: a hopeful fill takes the whole
    capacity there, the other one stops before the cell.
    """
    out, at = [], 0
    while len(out) < shards and at < ends[-1]:
        i = bisect_right(ends, at + capacity)
        if i == len(ends):
            at = ends[-1]
        elif hopeful and not cells[i].closed:
            at += capacity
        else:
            at = max(at, ends[i - 1] if i else 0)
        out.append(at)
    return out


def _least_capacity(cells: list[_Cell], ends: list[int], shards: int, hopeful: bool) -> int:
    low, high = 1, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(cells, ends, middle, shards, hopeful)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0.

    Rows are range-partitioned, so a shard spans many tasks; one count per task
    and shard gives each task the number it starts at.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, "shard", "hash", "id").sortWithinPartitions("shard", "hash", "id")
    placed = reliable_checkpoint(placed.withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    counts = placed.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return placed.join(F.broadcast(starts), ["shard", "task"]).withColumn("slot", F.col("place") + F.col("start"))
