"""Toxicity scores from a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words. A word enters the network as the
sum of two learned vectors: one of the word itself, if the training texts hold it
often enough, and the mean of those of its character 4-grams, which also covers
inflected and disguised forms. Two gated recurrent layers read a window in both
directions, attention weighs their states, and the window gets a margin. The
text's score combines the highest margin with the share of windows above zero.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import hashed_text as H

WINDOW, STRIDE = 64, 48  # words
GRAMS = 1 << 14  # hashed character 4-grams
WIDTH, STATES = 16, 16  # size of a word's vector, and of each direction's state
_BATCH = 2048  # windows scored at once
_PAD = 0


class ToxicityModel(NamedTuple):
    known: np.ndarray  # sorted hashes of the words with a vector of their own
    net: dict  # arrays of the network by name
    curve: np.ndarray  # logistic weights of the highest margin, the share above zero, and 1


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample: int = 3000,
                 windows: int = 12, passes: int = 5) -> ToxicityModel:
    """Learn from rows with a text and a label of 0 or 1; others teach nothing.

    The network is trained in one task on about ``sample`` rows, half of them of
    each label while they last, drawn by a hash of the whole row, and on at most
    ``windows`` evenly spaced windows of each. A fifth of these rows only turns
    margins into probabilities. If a label has no rows, every text gets the
    smoothed share of label 1.
    """
    hashable = [F.col(f"`{c}`") for c, kind in labelled.dtypes if "map<" not in kind]
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
                           F.pmod(F.xxhash64(*hashable), F.lit(1 << 30)).alias("place")).where("text is not null and label in (0, 1)")
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = counts.get(1, 0), counts.get(0, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), {}, np.array([0, 0, np.log((bad + 1) / (good + 1))]))
    few = min(bad, good, sample // 2)
    share = F.when(F.col("label") == 1, min(1.0, (few if bad <= good else sample - few) / bad)).otherwise(min(1.0, (few if good < bad else sample - few) / good))
    drawn = rows.where(F.col("place") < share * (1 << 30)).select("text", "label")
    found = drawn.mapInArrow(_sampler(windows), "label int, text binary").repartition(1)
    fitted = found.mapInArrow(_trainer(passes, bad / (bad + good)), "model binary").first()
    parts = dict(np.load(io.BytesIO(fitted["model"])))
    return ToxicityModel(parts.pop("known"), {k: v for k, v in parts.items() if k != "curve"}, parts["curve"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1 to every row (replacing a column of that name).

    All windows of the whole text are read. Texts without words, empty or NULL,
    are read as one empty window.
    """
    out = docs.drop(score_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for chunk in H.all_chunks(batches, text_col):
            score = _probability(_evidence(chunk.column(text_col), model), model.curve)
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(score)], names=[*chunk.schema.names, score_col])

    return out.mapInArrow(run, f"{schema}, `{score_col}` double")


def window_starts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word (counted within its text) and text number of every window; the last window of a long text ends with it."""
    steps = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(counts.size), steps)
    place = np.arange(text.size) - np.repeat(np.cumsum(steps) - steps, steps)
    return np.minimum(place * STRIDE, np.maximum(counts[text] - WINDOW, 0)), text


def _evidence(text: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Highest window margin, share of windows above zero and 1 for each text."""
    out = np.ones((len(text), 3))
    if not model.net:
        return out
    data, offsets = H.flat(text)
    hashes, owner, starts, ends = H.words(data, offsets, H.ALPHANUMERIC)
    counts = np.bincount(owner, minlength=len(text))
    first, of = window_starts(counts)
    first += (np.cumsum(counts) - counts)[of]
    distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    inputs = _inputs(*_features(data, starts[at], ends[at], distinct, model.known), model.net)
    margin = np.concatenate([_margins(which, first[i : i + _BATCH], counts[of[i : i + _BATCH]], inputs, model.net) for i in range(0, of.size, _BATCH)])
    begins = np.searchsorted(of, np.arange(len(text)))
    out[:, 0] = np.maximum.reduceat(margin, begins)
    out[:, 1] = np.add.reduceat((margin > 0).astype(float), begins) / np.diff(np.r_[begins, of.size])
    return out


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, known: np.ndarray):
    """Number of each word's own vector (0: none), and its character 4-grams with the word number of each."""
    own = np.searchsorted(known, hashes)
    own = np.where((own < known.size) & (known[np.minimum(own, known.size - 1)] == hashes), own + 1, 0) if known.size else np.zeros(hashes.size, np.int64)
    # Every word as bytes between two marks; A-Z as a-z.
    sizes = ends - starts + 2
    base = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(sizes.size), sizes)
    inner = np.arange(word.size) - base[word]
    letters = data[np.clip(starts[word] + inner - 1, 0, max(data.size - 1, 0))].astype(np.uint32)
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    letters = np.where((inner == 0) | (inner == sizes[word] - 1), 1, letters)
    letters = np.r_[letters, np.zeros(3, np.uint32)]
    n = word.size
    gram = letters[:n] | letters[1 : n + 1] << 8 | letters[2 : n + 2] << 16 | letters[3 : n + 3] << 24
    whole = (inner <= sizes[word] - 4) | (inner == 0)
    # A word of one letter has no 4-gram of its own; the mark after it separates it from the next word.
    gram = np.where(sizes[word] < 4, gram & np.uint32(0xFFFFFF), gram)
    return own, (H.mix(gram[whole].astype(np.uint64)) % np.uint64(GRAMS)).astype(np.int64), word[whole]


def _vectors(own: np.ndarray, grams: np.ndarray, word: np.ndarray, net: dict) -> np.ndarray:
    if not own.size:
        return np.zeros((0, WIDTH), np.float32)
    begins = np.searchsorted(word, np.arange(own.size))
    size = np.diff(np.r_[begins, word.size]).astype(np.float32)
    return net["words"][own] + np.add.reduceat(net["grams"][grams], begins, axis=0) / size[:, None]


def _inputs(own: np.ndarray, grams: np.ndarray, word: np.ndarray, net: dict) -> np.ndarray:
    """What each distinct word feeds into the gates of both directions; the last row is padding."""
    vectors = np.r_[_vectors(own, grams, word, net), np.zeros((1, WIDTH), np.float32)]
    return np.stack([vectors @ net["in"][d] + net["bias"][d] for d in (0, 1)])


def _places(first: np.ndarray, counts: np.ndarray, which: np.ndarray, padding: int) -> np.ndarray:
    """Word numbers of each window by place (place, window), padded behind short texts."""
    place = np.arange(min(WINDOW, max(1, int(counts.max(initial=1)))))[:, None]
    inside = place < counts[None, :]
    return np.where(inside, which[np.minimum(first + place, which.size - 1)], padding) if which.size else np.full(inside.shape, padding)


def _step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One gated step: new state, both gates, the candidate and its recurrent part."""
    r = h @ u
    gates = 1 / (1 + np.exp(-(x[:, : 2 * STATES] + r[:, : 2 * STATES])))
    keep, reset = gates[:, :STATES], gates[:, STATES:]
    new = np.tanh(x[:, 2 * STATES :] + reset * r[:, 2 * STATES :])
    return new + keep * (h - new), keep, reset, new, r[:, 2 * STATES :]


def _margins(which: np.ndarray, first: np.ndarray, counts: np.ndarray, inputs: np.ndarray, net: dict) -> np.ndarray:
    places = _places(first, counts, which, inputs.shape[1] - 1)
    inside = (places != inputs.shape[1] - 1).astype(np.float32)
    long, n = places.shape
    states = np.zeros((long, n, 2 * STATES), np.float32)
    for d in (0, 1):
        h = np.zeros((n, STATES), np.float32)
        for t in range(long) if d == 0 else range(long - 1, -1, -1):
            h = _step(inputs[d][places[t]], h, net["state"][d])[0] * inside[t][:, None]
            states[t, :, d * STATES : (d + 1) * STATES] = h
    return _attend(states, inside, net)[0]


def _attend(states: np.ndarray, inside: np.ndarray, net: dict) -> tuple[np.ndarray, ...]:
    """Margin of each window, with the attention weights and the pooled states behind it."""
    look = states @ net["look"] + (inside - 1) * 1e4
    weight = np.exp(look - look.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ net["out"][:-1] + net["out"][-1], weight, pooled


def _sampler(windows: int):
    """Evenly spaced windows of each drawn text, as one text with a line for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in H.all_chunks(batches, "text"):
            data, offsets = H.flat(chunk.column("text"))
            _, owner, starts, ends = H.words(data, offsets, H.ALPHANUMERIC)
            counts = np.bincount(owner, minlength=chunk.num_rows)
            first, of = window_starts(counts)
            base, raw, rows = np.cumsum(counts) - counts, data.tobytes(), []
            for i, n in enumerate(counts.tolist()):
                own = first[np.searchsorted(of, i) : np.searchsorted(of, i, "right")]
                own = own[np.unique(np.linspace(0, own.size - 1, windows).astype(int))] + base[i]
                rows.append(b"\n".join(raw[starts[a] : ends[a + min(n, WINDOW) - 1]].replace(b"\n", b" ") for a in own.tolist()) if n else b"")
            yield pa.RecordBatch.from_arrays([chunk.column("label"), pa.array(rows, pa.binary())], names=["label", "text"])

    return run


def _trainer(passes: int, prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
        rows.sort()  # the same model whatever order the rows arrive in
        model = train(rows, passes, prior)
        file = io.BytesIO()
        np.savez(file, known=model.known, curve=model.curve, **model.net)
        yield pa.RecordBatch.from_arrays([pa.array([file.getvalue()], pa.binary())], names=["model"])

    return run


def train(rows: list[tuple[bytes, int]], passes: int, prior: float, rate: float = 0.01, size: int = 128) -> ToxicityModel:
    """Train the network on texts of one window a line, and its curve on a fifth of them kept aside.

    ``prior`` is the share of label 1 among all texts, which the curve restores.
    """
    random = np.random.default_rng(7)
    label = np.array([y for _, y in rows], np.float32)
    lines = [line for text, _ in rows for line in text.split(b"\n")]
    of = np.repeat(np.arange(len(rows)), [text.count(b"\n") + 1 for text, _ in rows])
    data, offsets = np.frombuffer(b"".join(lines), np.uint8), np.r_[0, np.cumsum([len(line) for line in lines])]
    hashes, owner, starts, ends = H.words(data, offsets, H.ALPHANUMERIC)
    counts = np.bincount(owner, minlength=len(lines))
    first = np.cumsum(counts) - counts
    distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    held = np.arange(len(rows)) % 5 == 0

    # Words of at least five training texts get a vector of their own.
    pairs = np.unique(which * len(rows) + of[owner]) if which.size else np.zeros(0, np.int64)
    spread = np.bincount(pairs[~held[pairs % len(rows)]] // len(rows), minlength=distinct.size)
    known = distinct[spread >= 5]
    own, grams, word = _features(data, starts[at], ends[at], distinct, known)
    bounds = np.searchsorted(word, np.arange(distinct.size + 1))

    net = {"words": random.normal(0, 0.1, (known.size + 1, WIDTH)), "grams": random.normal(0, 0.1, (GRAMS, WIDTH)),
           "in": random.normal(0, 0.25, (2, WIDTH, 3 * STATES)), "state": random.normal(0, 0.25, (2, STATES, 3 * STATES)),
           "bias": np.zeros((2, 3 * STATES)), "look": random.normal(0, 0.1, 2 * STATES), "out": random.normal(0, 0.1, 2 * STATES + 1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    net["words"][0] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    # A text's windows weigh as much as one window together with the root of their number.
    weight = (1 / np.sqrt(np.bincount(of, minlength=len(rows))))[of].astype(np.float32)
    lines_in = np.flatnonzero(~held[of])
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        order = random.permutation(lines_in)
        for i in range(0, order.size, size):
            part = order[i : i + size]
            _learn(part, which, first[part], counts[part], label[of[part]], weight[part], own, grams, bounds, net, moments, step, random)

    inputs = _inputs(own, grams, word, net)
    check = np.flatnonzero(held[of])
    margin = np.concatenate([_margins(which, first[p], counts[p], inputs, net) for p in np.array_split(check, max(1, check.size // _BATCH))])
    begins = np.searchsorted(of[check], np.flatnonzero(held))
    spans = np.diff(np.r_[begins, check.size])
    evidence = np.c_[np.maximum.reduceat(margin, begins), np.add.reduceat((margin > 0).astype(float), begins) / spans, np.ones(begins.size)]
    curve = _logistic(evidence, label[held] > 0)
    share = min(max(float(label.mean()), 1e-6), 1 - 1e-6)
    curve[2] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return ToxicityModel(known, net, curve)


def _learn(part, which, first, counts, label, weight, own, grams, bounds, net, moments, rate, random) -> None:
    """One step of gradient descent on some windows."""
    places = _places(first, counts, which, -1)
    used, local = np.unique(places[places >= 0], return_inverse=True)
    if not used.size:
        return
    inside = (places >= 0).astype(np.float32)
    words = np.full(places.shape, used.size)
    words[places >= 0] = local
    mine = np.where(random.random(used.size) < 0.3, 0, own[used])  # so that spelling learns too
    spans = bounds[used + 1] - bounds[used]
    word = np.repeat(np.arange(used.size), spans)
    gram = grams[np.repeat(bounds[used] - np.cumsum(spans) + spans, spans) + np.arange(word.size)]
    vectors = np.r_[_vectors(mine, gram, word, net), np.zeros((1, WIDTH), np.float32)]
    long, n = places.shape
    entered = vectors[words]
    states, kept = np.zeros((long, n, 2 * STATES), np.float32), []
    for d in (0, 1):
        x, h, saved = (vectors @ net["in"][d] + net["bias"][d])[words], np.zeros((n, STATES), np.float32), {}
        for t in range(long) if d == 0 else range(long - 1, -1, -1):
            out = _step(x[t], h, net["state"][d])
            saved[t] = (h, *out[1:])
            h = out[0] * inside[t][:, None]
            states[t, :, d * STATES : (d + 1) * STATES] = h
        kept.append(saved)
    margin, look, pooled = _attend(states, inside, net)
    error = (1 / (1 + np.exp(-margin)) - label) * weight / n

    slope = {k: np.zeros_like(v) for k, v in net.items() if k not in ("words", "grams")}
    slope["out"] = np.r_[error @ pooled, error.sum()].astype(np.float32)
    back = error[:, None] * net["out"][:-1]
    towards = np.einsum("tnk,nk->tn", states, back)
    towards = look * (towards - (look * towards).sum(axis=0))
    slope["look"] = np.einsum("tn,tnk->k", towards, states)
    above = look[:, :, None] * back + towards[:, :, None] * net["look"]
    below = np.zeros_like(entered)
    for d in (0, 1):
        carry, flow = np.zeros((n, STATES), np.float32), np.zeros((long, n, 3 * STATES), np.float32)
        for t in range(long - 1, -1, -1) if d == 0 else range(long):
            h, keep, reset, new, recurrent = kept[d][t]
            up = (carry + above[t, :, d * STATES : (d + 1) * STATES]) * inside[t][:, None]
            fresh = up * (1 - keep) * (1 - new * new)
            gates = np.c_[up * (h - new) * keep * (1 - keep), fresh * recurrent * reset * (1 - reset)]
            flow[t] = np.c_[gates, fresh]
            through = np.c_[gates, fresh * reset]
            slope["state"][d] += h.T @ through
            carry = up * keep + through @ net["state"][d].T
        flat = flow.reshape(-1, 3 * STATES)
        slope["bias"][d] = flat.sum(axis=0)
        slope["in"][d] = entered.reshape(-1, WIDTH).T @ flat
        below += flow @ net["in"][d].T
    for k, v in slope.items():
        _adam(net[k], moments[k], slice(None), v, rate)
    of_word = _sums(words.ravel(), below.reshape(-1, WIDTH), used.size + 1)[:-1]
    rows = np.flatnonzero(mine)
    _adam(net["words"], moments["words"], mine[rows], of_word[rows], rate)
    cells, cell = np.unique(gram, return_inverse=True)
    _adam(net["grams"], moments["grams"], cells, _sums(cell, (of_word / spans[:, None])[word], cells.size), rate)


def _sums(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the rows of each group."""
    order = np.argsort(group, kind="stable")
    out = np.zeros((groups, values.shape[1]), np.float32)
    present, begins = np.unique(group[order], return_index=True)
    out[present] = np.add.reduceat(values[order], begins, axis=0)
    return out


def _adam(values: np.ndarray, moments: tuple[np.ndarray, np.ndarray], rows, slope: np.ndarray, rate: float) -> None:
    """Adam on the given rows; others keep their moments."""
    mean, square = moments
    mean[rows] = 0.9 * mean[rows] + 0.1 * slope
    square[rows] = 0.99 * square[rows] + 0.01 * slope * slope
    values[rows] -= rate * mean[rows] / (np.sqrt(square[rows]) + 1e-6)


def _logistic(evidence: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve over the evidence, by Newton steps of bounded length with a small penalty."""
    weights, start = np.array([1.0, 0.0, 0.0]), np.array([1.0, 0.0, 0.0])
    target = np.where(truth, 1 - 1 / (truth.sum() + 2), 1 / ((~truth).sum() + 2))
    for _ in range(50):
        p = _probability(evidence, weights)
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.05 * np.eye(3)
        step = np.linalg.solve(bend, evidence.T @ (p - target) + 0.05 * (weights - start))
        weights = weights - step / max(1.0, float(np.linalg.norm(step)))
    return np.r_[np.maximum(weights[:2], 0), weights[2]]


def _probability(evidence: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
