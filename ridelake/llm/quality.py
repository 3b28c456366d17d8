"""Text quality scores from a linear model over naive-Bayes-scaled n-gram indicators.

Each n-gram that occurs in a text counts once, scaled by how much more often it
occurs in good than in bad texts (the log-count ratio over all labelled texts).
A hinge-loss model over these features is fitted by dual coordinate descent.
Besides words, the n-grams cover word shapes (case, closing punctuation,
repetition of the word before), which tell lists, shouting and repeats apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import cell_counts
from ridelake.llm import hashed_text as H

CELLS = 1 << 18
_SYMBOL = np.array([0 if chr(b).isalnum() or b >= 0x80 else b for b in range(256)], np.uint64)
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)], np.uint64)


class QualityModel(NamedTuple):
    ratios: np.ndarray  # log-count ratio of each n-gram cell
    weights: np.ndarray  # of the linear model, times the ratios
    slope: float
    offset: float


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", sample: int = 20_000,
                smoothing: float = 1.0, cost: float = 1.0, passes: int = 10) -> QualityModel:
    """Learn from rows with a text and a label of 0 or 1; others teach nothing.

    Log-count ratios come from all rows. The linear model is fitted in one task
    on about ``sample`` rows, drawn by a hash of the text; a fifth of them only
    serves to turn margins into probabilities. If a class has no rows, the model
    scores every text with the smoothed share of label 1.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    counts = cell_counts.total(rows.mapInArrow(_class_counts, cell_counts.SCHEMA), 2 * CELLS + cell_counts.PARTS)
    bad, good, (n_bad, n_good) = counts[:CELLS] + smoothing, counts[CELLS : 2 * CELLS] + smoothing, counts[2 * CELLS : 2 * CELLS + 2].tolist()
    ratios = (np.log(good / good.sum()) - np.log(bad / bad.sum())).astype(np.float32)
    if not n_bad or not n_good:
        return QualityModel(ratios, np.zeros(CELLS, np.float32), 1.0, float(np.log((n_good + 1) / (n_bad + 1))))
    share = min(1.0, sample / (n_bad + n_good))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    shared = labelled.sparkSession.sparkContext.broadcast(ratios)
    features = drawn.mapInArrow(_feature_rows, "label int, cells binary").repartition(1)
    fitted = features.mapInArrow(_fitter(shared, cost, passes), "weights binary, slope double, offset double").first()
    return QualityModel(ratios, np.frombuffer(fitted["weights"], np.float32) * ratios, fitted["slope"], fitted["offset"])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row (replacing a column of that name). Empty and NULL texts have no n-grams."""
    out = docs.drop(score_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, weights, slope, offset = shared.value
        for chunk in H.all_chunks(batches, text_col):
            cells, bounds = text_cells(chunk.column(text_col))
            value = np.r_[0, np.cumsum(weights[cells], dtype=np.float64)]
            length = np.r_[0, np.cumsum(ratios[cells].astype(np.float64) ** 2)]
            margin = np.diff(value[bounds]) / np.sqrt(np.maximum(np.diff(length[bounds]), 1e-9))
            score = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(score)], names=[*chunk.schema.names, score_col])

    return out.mapInArrow(run, f"{schema}, `{score_col}` double")


def text_cells(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram cells of each text, sorted, and where each text's cells start."""
    data, offsets = H.flat(text)
    hashes, owner, starts, ends = H.words(data, offsets, H.SPACED, fold=False)
    if not hashes.size:
        return np.zeros(0, np.int64), np.zeros(len(text) + 1, np.int64)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])].astype(np.uint64)
    last, before = data[ends - 1], data[np.maximum(ends - 2, starts)]
    shape = _SYMBOL[last] << np.uint64(16) | _SYMBOL[before] << np.uint64(8) | _CAPITAL[data[starts]] << np.uint64(2) | _CAPITAL[before] << np.uint64(1) | again
    shape = H.mix(shape + np.uint64(1))
    grams = [H.ngrams(x, owner, n) for x, n in ((hashes, 1), (hashes, 2), (shape, 1), (shape, 2), (shape, 3))]
    keys = np.concatenate([of * CELLS + ((g + np.uint64(k)) % np.uint64(CELLS)).astype(np.int64) for k, (g, of) in enumerate(grams)])
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    return keys % CELLS, np.searchsorted(keys, np.arange(len(text) + 1) * CELLS)


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each cell; the last counters hold the number of texts."""
    total = np.zeros(2 * CELLS + cell_counts.PARTS, np.int64)
    for chunk in H.all_chunks(batches, "text"):
        cells, bounds = text_cells(chunk.column("text"))
        label = chunk.column("label").to_numpy()
        np.add.at(total, cells + CELLS * np.repeat(label, np.diff(bounds)).astype(np.int64), 1)
        np.add.at(total, 2 * CELLS + label, 1)
    yield cell_counts.packed(total)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in H.all_chunks(batches, "text"):
        cells, bounds = text_cells(chunk.column("text"))
        cells = cells.astype(np.int32)
        rows = [cells[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([chunk.column("label"), pa.array(rows, pa.binary())], names=["label", "cells"])


def _fitter(shared, cost: float, passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, rows = shared.value, []
        for batch in batches:
            rows += zip(batch.column("cells").to_pylist(), batch.column("label").to_pylist())
        rows.sort()  # the same model whatever order the rows arrive in
        order = np.random.default_rng(1)
        held = np.arange(len(rows)) % 5 == 0
        cells = [np.frombuffer(c, np.int32) for c, _ in rows]
        sign = np.array([1.0 if label else -1.0 for _, label in rows])
        values = [(r := ratios[c]) / max(float(np.sqrt(r @ r)), 1e-9) for c in cells]
        # The rarer label weighs as much as the other in total.
        most = {s: cost * len(rows) / (2 * max(1, int((sign == s).sum()))) for s in (1.0, -1.0)}
        weights, alpha, train = np.zeros(CELLS, np.float32), np.zeros(len(rows)), np.flatnonzero(~held)
        for _ in range(passes):
            for i in order.permutation(train).tolist():
                c, x, y = cells[i], values[i], sign[i]
                if c.size:
                    new = min(max(alpha[i] + 1.0 - y * float(weights[c] @ x), 0.0), most[y])
                    if new != alpha[i]:
                        weights[c] += np.float32((new - alpha[i]) * y) * x
                        alpha[i] = new
        check = np.flatnonzero(held)
        margin = np.array([float(weights[cells[i]] @ values[i]) for i in check.tolist()])
        slope, offset = _logistic(margin, sign[check] > 0)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([slope]), pa.array([offset])], names=["weights", "slope", "offset"])

    return run


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps with a small penalty."""
    x, w = np.c_[margin, np.ones(margin.size)], np.array([1.0, 0.0])
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1.0, 0.0]))
    return float(max(w[0], 1e-3)), float(w[1])
