"""Sum fixed-size arrays of counters over all tasks of a job.

A task packs its counters into a few compressed parts; the parts are added up
in as many streams, and only the sums, of a fixed size, reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 16
SCHEMA = "part int, counts binary"


def pack(counts: np.ndarray) -> list[bytes]:
    """The counters as ``PARTS`` compressed pieces (their number must be a multiple of it)."""
    narrow = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return [zlib.compress(part.tobytes(), 1) for part in np.split(narrow, PARTS)]


def packed(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(pack(counts), pa.binary())], names=["part", "counts"])


def total(parts: DataFrame, cells: int, finish: Callable[[np.ndarray], np.ndarray] = lambda sums: sums, kind: type = np.int64) -> np.ndarray:
    """Sums of the counters in a DataFrame of ``part`` and ``counts`` as packed by the tasks.

    Where narrower values of type ``kind`` will do, ``finish`` makes them of the sums before they leave the tasks.
    """
    size = cells // PARTS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed_counts in zip(*(c.to_pylist() for c in batch.columns)):
                raw = zlib.decompress(packed_counts)
                sums[part] = sums.get(part, 0) + np.frombuffer(raw, dtype=f"u{len(raw) // size}").astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([finish(v).astype(kind).tobytes() for v in sums.values()], pa.binary())],
                                             names=["part", "counts"])

    out = np.zeros((PARTS, size), kind)
    for row in parts.repartition(PARTS, "part").mapInArrow(add, SCHEMA).collect():
        out[row["part"]] = np.frombuffer(row["counts"], kind)
    return out.ravel()
