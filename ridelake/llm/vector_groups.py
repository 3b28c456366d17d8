"""Groups of nearly equal embeddings, found with navigable small-world graphs.

The vectors of a label are dealt into shards of bounded size, and each shard gets
a hierarchical small-world graph. Every vector is then searched for in every
shard of its label. Beams are widened until audits find planted near copies;
a shard whose audit still fails is compared vector by vector. Each link's cosine is computed in double precision, and linked vectors are
joined into groups.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.operators.relational import reliable_checkpoint

SHARD_VECTORS = 8192
BLOCK_VECTORS = 2048
_STEP_QUERIES = 512
_WIDEST = 512


def link_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 recall: float = 0.99) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Only vectors of the same label link, when their cosine is at least
    ``least``. Vectors that are NULL, empty, zero, without a label or with a
    NULL or non-finite component link with nothing, and so do those of another
    length than the vector compared. Equal vectors are searched for once but
    count one by one. ``recall`` is what each shard's audit must reach; links
    may be missed, but none is reported below ``least``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = rows.withColumn("key", F.when(usable, F.sha2(F.concat_ws(",", "label", F.array_join("vector", ",")), 256)))
    single = reliable_checkpoint(rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))

    single = single.withColumn("width", F.size("vector"))
    sizes = single.groupBy("label", "width").agg(F.count(F.lit(1)).alias("n"))
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 40))
    dealt = single.join(F.broadcast(sizes), ["label", "width"])
    kind = {f.name: f.dataType.simpleString() for f in single.schema.fields}
    graphs = dealt.groupBy("label", "width", (spread % F.ceil(F.col("n") / SHARD_VECTORS)).alias("shard")).applyInPandas(
        _indexer(least, recall), f"label {kind['label']}, width int, graph binary")
    blocks = dealt.groupBy("label", "width", (spread % F.ceil(F.col("n") / BLOCK_VECTORS)).alias("block")).applyInPandas(
        _packer, f"label {kind['label']}, width int, queries binary")
    work = reliable_checkpoint(graphs).join(blocks, ["label", "width"]).select("graph", "queries")
    work = work.repartition(max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    found = reliable_checkpoint(work.mapInArrow(_searcher(least), "a long, b long, links long"))

    groups = connected_components(found.where("b is not null").select("a", "b"))
    counts = found.where("links is not null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    single = single.select("key", "id", "copies").join(counts, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.select("id", "key").join(single, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


class SmallWorld:
    """A layered graph over unit vectors. Each layer holds a sixteenth of the one below.

    Vectors are added in batches: a batch is searched for in the graph so far
    and compared with itself, then linked both ways.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 16):
        self.exact, self.vectors, self.beam = vectors, vectors.astype(np.float32), 32
        self.layers: list[np.ndarray] = []  # neighbours of each vector, -1 where there are none
        sizes = [len(vectors)]
        while sizes[-1] > 64:
            sizes.append(sizes[-1] // 16 + 1)
        self.top = sizes[-1]  # vectors 0..top-1 are compared directly
        for size in reversed(sizes):
            self._build(size, degree if size != len(vectors) else 2 * degree)

    def _build(self, size: int, degree: int) -> None:
        links = np.full((size, degree), -1, np.int32)
        self.layers.append(links)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, max(64, 2 * done), done + _STEP_QUERIES))
            own = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(own, -2)
            near = np.argsort(-own, axis=1)[:, : degree // 2]
            ids, close = batch[near], np.take_along_axis(own, near, axis=1)
            if done:
                old, old_close = self._beam(self.vectors[batch], self._entries(self.vectors[batch], len(self.layers) - 1, done), links, 2 * degree)
                ids, close = np.hstack([ids, old]), np.hstack([close, old_close])
            best = np.argsort(np.where(close > 0.9, -1 - (ids ^ batch[:, None]) * 2654435761 % 1000003, -close), axis=1)
            best = np.hstack([best[:, : degree // 4], np.argsort(-np.where(close > 0.9, -2, close), axis=1)[:, : degree // 4]])
            ids, close = np.take_along_axis(ids, best, axis=1), np.take_along_axis(close, best, axis=1)
            a, b = np.repeat(batch, ids.shape[1]), ids.ravel()
            keep = (b >= 0) & (close.ravel() > -2)
            self._link(links, np.r_[a[keep], b[keep]], np.r_[b[keep], a[keep]])
            done = int(batch[-1]) + 1

    def _link(self, links: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Add links a -> b and keep the closest of each vector, but half of its places for the newest far ones."""
        touched = np.unique(a)
        old = links[touched]
        a, b = np.r_[a, np.repeat(touched, old.shape[1])], np.r_[b, old.ravel()]
        pairs = np.unique(a[b >= 0].astype(np.int64) << 32 | b[b >= 0])
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        close = np.einsum("ij,ij->i", self.vectors[a], self.vectors[b])
        # Near copies get half the places at most, or a dense group would be cut off from the rest. Which
        # of them stay is random: links to the closest ones only would break the group into cliques.
        copy = close > 0.9
        order = np.lexsort((np.where(copy, (a ^ b) * 2654435761 % 1000003, -close), copy, a))
        a, b, copy = a[order], b[order], copy[order]
        group = a * 2 + copy
        first = np.r_[True, group[1:] != group[:-1]]
        place = np.arange(a.size) - np.maximum.accumulate(np.where(first, np.arange(a.size), 0))
        keep = place < links.shape[1] // 2
        a, b = a[keep], b[keep]
        first = np.r_[True, a[1:] != a[:-1]]
        place = np.arange(a.size) - np.maximum.accumulate(np.where(first, np.arange(a.size), 0))
        links[touched] = -1
        links[a, place] = b

    def _entries(self, queries: np.ndarray, layer: int, known: int | None = None) -> np.ndarray:
        """Where to start on a layer: the closest vectors found on the layers above."""
        most = min(self.top, known or self.top)
        close = queries @ self.vectors[:most].T
        entry = np.argsort(-close, axis=1)[:, :4]
        for links in self.layers[1:layer]:
            entry = self._beam(queries, entry, links, 8)[0][:, :4]
        if known is not None:
            entry = np.where(entry < known, entry, 0)
        return entry

    def _beam(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all queries at once; returns ids and similarities, closest first."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for missing neighbours
        ids = np.full((n, width), -1, np.int64)
        close = np.full((n, width), -2.0, np.float32)
        ids[:, : entry.shape[1]] = entry
        entry_close = np.einsum("nd,nkd->nk", queries, self.vectors[entry])
        twice = np.tril(entry[:, :, None] == entry[:, None, :], -1).any(axis=2) | (entry < 0)
        close[:, : entry.shape[1]] = np.where(twice, -2, entry_close)
        seen[rows, entry] = True
        seen[:, -1] = True
        fresh = close > -2
        live = np.arange(n)
        while live.size:
            at, now = np.arange(live.size)[:, None], np.where(fresh[live], close[live], -3)
            pick = np.argpartition(-now, min(3, width - 1), axis=1)[:, :4]
            open_pick = np.take_along_axis(now, pick, axis=1) > -2
            going = open_pick.any(axis=1)
            live, pick, open_pick = live[going], pick[going], open_pick[going]
            if not live.size:
                break
            at = live[:, None]
            fresh[at, pick] = False
            new = np.where(open_pick[:, :, None], links[np.maximum(ids[at, pick], 0)], -1).reshape(live.size, -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[at, new]] = -1
            seen[at, new] = True
            new_close = np.where(new >= 0, np.einsum("nd,nkd->nk", queries[live], self.vectors[new]), -2)
            all_ids, all_close = np.hstack([ids[live], new]), np.hstack([close[live], new_close])
            all_fresh = np.hstack([fresh[live], new >= 0])
            best = np.argsort(-all_close, axis=1, kind="stable")[:, :width]
            ids[live], close[live], fresh[live] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_close, all_fresh))
        return ids, close

    def search(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector number with a cosine of at least ``least``.

        From what the beam finds, the search goes on through all neighbours
        that are about as close, however many there are. Without a beam, all
        vectors are compared.
        """
        if not self.beam:
            return np.nonzero(queries @ self.exact.T >= least)
        reach = 2 * least - 1  # members of a dense group also meet through ones a little farther away
        rough = queries.astype(np.float32)
        ids, close = self._beam(rough, self._entries(rough, len(self.layers) - 1), self.layers[-1], self.beam)
        query, place = np.nonzero((close >= reach) & (ids >= 0))
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        new, out = (query, ids[query, place]), []
        seen[new] = True
        while new[0].size:
            exact = np.concatenate([np.einsum("ij,ij->i", queries[new[0][k : k + 100_000]], self.exact[new[1][k : k + 100_000]]) for k in range(0, new[0].size, 100_000)])
            out.append((new[0][exact >= least], new[1][exact >= least]))
            new = new[0][exact >= reach], new[1][exact >= reach]
            beyond = self.layers[-1][new[1]]
            query, vector = np.repeat(new[0], beyond.shape[1]), beyond.ravel()
            fit = (vector >= 0) & ~seen[query, vector]
            pairs = np.unique(query[fit] * len(self.vectors) + vector[fit])
            new = pairs // len(self.vectors), pairs % len(self.vectors)
            seen[new] = True
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (query, query)

    def widen(self, least: float, recall: float) -> None:
        """Widen the beam until enough near copies, made from some of the vectors, lead back to their originals; if none is wide enough, do without."""
        random = np.random.default_rng(3)
        some = random.choice(len(self.vectors), min(_STEP_QUERIES, len(self.vectors)), replace=False)
        noise = random.normal(size=(len(some), self.exact.shape[1]))
        noise -= np.einsum("ij,ij->i", noise, self.exact[some])[:, None] * self.exact[some]
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        angle = (1 + least) / 2
        copies = angle * self.exact[some] + np.sqrt(1 - angle**2) * noise * (self.exact.shape[1] > 1)
        while True:
            query, vector = self.search(copies, least - 1e-9)
            if (some[query] == vector).sum() >= recall * len(some):
                return
            if self.beam >= min(len(self.vectors), _WIDEST):
                self.beam = 0
                return
            self.beam *= 2


def _units(rows: pd.DataFrame) -> np.ndarray:
    vectors = np.array(rows["vector"].tolist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _indexer(least: float, recall: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        graph = SmallWorld(_units(rows))
        graph.widen(least, recall)
        packed = pickle.dumps((rows["id"].to_numpy(), rows["copies"].to_numpy(), graph.exact, graph.layers, graph.beam, graph.top))
        return pd.DataFrame({"label": rows["label"].iloc[:1], "width": rows["width"].iloc[:1], "graph": [packed]})

    return run


def _packer(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"label": rows["label"].iloc[:1], "width": rows["width"].iloc[:1], "queries": [pickle.dumps((rows["id"].to_numpy(), _units(rows)))]})


def _searcher(least: float):
    """For each block of queries and shard: how often each query links, and links that join the same groups as all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, copies, exact, layers, beam, top = pickle.loads(batch.column("graph")[i].as_py())
                graph = SmallWorld.__new__(SmallWorld)
                graph.exact, graph.vectors, graph.layers, graph.beam, graph.top = exact, exact.astype(np.float32), layers, beam, top
                names, queries = pickle.loads(batch.column("queries")[i].as_py())
                for start in range(0, len(names), _STEP_QUERIES):
                    query, vector = graph.search(queries[start : start + _STEP_QUERIES], least)
                    a, b, n = names[start + query], ids[vector], copies[vector]
                    other = a != b
                    a, b, n = a[other], b[other], n[other]
                    linked, place = np.unique(a, return_inverse=True)
                    low, high = _forest(a, b)
                    none = pa.nulls(len(low), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64()), none], names=["a", "b", "links"])
                    sums = np.bincount(place, weights=n, minlength=len(linked)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(linked, pa.int64()), pa.nulls(len(linked), pa.int64()), pa.array(sums)], names=["a", "b", "links"])

    return run


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id the smallest one it reaches through these links."""
    ids, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b, low = ends[: a.size], ends[a.size :], np.arange(ids.size)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return ids, ids[low]
        low = new
