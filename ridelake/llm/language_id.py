"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of letter n-grams (two and three bytes of its
lower-cased letters). Each language has several centroids, found by clustering
a bounded sample of labelled texts; the document frequencies behind the
weights cover all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm import cell_counts
from ridelake.llm import hashed_text as H

DIMENSIONS = 1 << 12
UNKNOWN = "und"
_CHUNK = 1 << 20
_ROWS = 128  # texts whose vectors are in memory at once

# Letters of lower-cased text as they are, any other ASCII character as a blank.
_LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else 0x20 for b in range(256))


class Centroids(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each n-gram cell
    languages: list
    vectors: np.ndarray  # (centroid, DIMENSIONS), unit length
    owner: np.ndarray  # language number of each centroid
    radius: np.ndarray  # least similarity at which a centroid accepts a long text


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 4,
                  sample: int = 2000) -> Centroids:
    """Learn centroids from labelled texts.

    Rows without text or language teach nothing. Document frequencies come from
    all rows; the clusters of each language from about ``sample`` of its rows,
    drawn by a hash of the text, so the model does not depend on partitions.
    Without a single usable row there are no languages and every text is unknown.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    seen = cell_counts.total(rows.select("text").mapInArrow(_document_frequency, cell_counts.SCHEMA), DIMENSIONS)
    weights = np.log((1 + sum(counts.values())) / (1 + seen)).astype(np.float32) + 1

    shares = F.lit(None).cast("double")
    for lang, n in counts.items():
        shares = F.when(F.col("lang") == lang, F.lit(min(1.0, sample / n))).otherwise(shares)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares * (1 << 30))
    found = drawn.groupBy("lang").applyInPandas(_clusterer(weights, clusters), "lang string, vector binary, radius double").collect()
    languages = sorted({r["lang"] for r in found})
    found.sort(key=lambda r: (r["lang"], r["vector"]))
    return Centroids(weights, languages, np.array([np.frombuffer(r["vector"], np.float32) for r in found]).reshape(-1, DIMENSIONS),
                     np.array([languages.index(r["lang"]) for r in found], np.int64), np.array([r["radius"] for r in found]))


def identify_languages(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_accepted`` to every row (replacing columns of these names).

    ``score`` is the cosine to the nearest centroid, 0 to 1. A text that is NULL
    or has no letter is ``und`` with score 0. ``lang_accepted`` is false for
    those and for texts much farther from every centroid than the texts of its
    language; such a text still gets the nearest language as its prediction.
    """
    out = docs.drop("lang_pred", "score", "lang_accepted")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for chunk in H.all_chunks(batches, text_col):
            best, score, accepted = (np.concatenate(x) for x in zip(*(_nearest(part.column(text_col), model) for part in H.chunks(chunk, text_col, _CHUNK))))
            yield pa.RecordBatch.from_arrays([*chunk.columns, pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.array(accepted)],
                                             names=[*chunk.schema.names, "lang_pred", "score", "lang_accepted"])

    return out.mapInArrow(run, schema + ", lang_pred string, score double, lang_accepted boolean")


def ngram_counts(text: pa.Array) -> np.ndarray:
    """How often the hashed letter n-grams of two and three bytes occur in each text, blanks around it included."""
    data, offsets = H.flat(pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(text, "").cast(pa.string())), " ", ""))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8).astype(np.uint16)
    pairs = letters[:-1] * np.uint16(40503) + letters[1:] * np.uint16(10007)
    triples = (pairs[:-1] + letters[2:] * np.uint16(27361)) >> np.uint16(4)
    pairs = (pairs + np.uint16(5)) >> np.uint16(4)
    counts = np.zeros((len(text), DIMENSIONS), np.int64)
    for row, a, b in zip(counts, offsets[:-1].tolist(), offsets[1:].tolist()):
        row += np.bincount(pairs[a : b - 1], minlength=DIMENSIONS)
        row += np.bincount(triples[a : max(a, b - 2)], minlength=DIMENSIONS)
    return counts


def _vectors(text: pa.Array, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(ngram_counts(text).astype(np.float32)) * weights
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(length, 1e-9)[:, None]


def _nearest(text: pa.Array, model: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return np.zeros(len(text), np.int64), np.zeros(len(text)), np.zeros(len(text), bool)
    best, score, accepted = [], [], []
    for start in range(0, len(text), _ROWS):
        part = text.slice(start, _ROWS)
        close = _vectors(part, model.weights) @ model.vectors.T
        first = close.argmax(axis=1)
        top = close[np.arange(len(part)), first]
        # Short texts fill few cells and lie farther out, by about the root of their length.
        size = pc.fill_null(pc.utf8_length(part), 0).to_numpy(zero_copy_only=False)
        best.append(model.owner[first])
        score.append(np.clip(top, 0, 1))
        accepted.append(top >= model.radius[first] * np.minimum(1, np.sqrt(size / 1000)))
    best, score, accepted = np.concatenate(best), np.concatenate(score), np.concatenate(accepted)
    return np.where(lettered, best, len(model.languages)), np.where(lettered, score, 0.0), accepted & lettered


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(DIMENSIONS, np.int64)
    for chunk in (part for c in H.all_chunks(batches, "text") for part in H.chunks(c, "text", _CHUNK)):
        for start in range(0, chunk.num_rows, _ROWS):
            total += (ngram_counts(chunk.column("text").slice(start, _ROWS)) > 0).sum(axis=0)
    yield cell_counts.packed(total)


def _clusterer(weights: np.ndarray, clusters: int):
    """Spherical k-means over one language's sample; starts from far-apart texts."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        text = pa.array(rows["text"].sort_values(), pa.string())
        vectors = np.concatenate([_vectors(part.column(0), weights) for part in H.chunks(pa.RecordBatch.from_arrays([text], names=["text"]), "text", _CHUNK)])
        mean = vectors.mean(axis=0)
        centres = [mean / max(float(np.linalg.norm(mean)), 1e-9)]
        for _ in range(min(clusters, len(vectors)) - 1):
            centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(axis=1))])
        centres = np.array(centres)
        for _ in range(10):
            own = (vectors @ centres.T).argmax(axis=1)
            sums = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
        close = vectors @ centres.T
        own, size = close.argmax(axis=1), pc.utf8_length(text).to_numpy()
        scaled = close.max(axis=1) / np.maximum(1e-3, np.minimum(1, np.sqrt(size / 1000)))
        radius = np.full(len(centres), 0.3 * np.quantile(scaled, 0.01))  # well below what the language's own texts reach
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "vector": [c.astype(np.float32).tobytes() for c in centres], "radius": radius})

    return run
