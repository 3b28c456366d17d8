"""Groups spelling variants: words of a corpus that differ by one edit, found by an index of variable-length grams.

A dictionary holds the grams that are frequent among the distinct words. Read
from any place, a word's gram is the shortest one that is not frequent, so common
beginnings such as "inter" are read further than rare ones. One edit affects only
the grams that cover it. Each word therefore looks up three grams that do not
overlap: an edit affects one of them at most, so every word that is one edit away
is in two of the three lists. The lists are merged by joining on pairs of grams;
words that meet are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.relational import reliable_checkpoint

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_DISTINCT = 200_000  # words that a task counts before it hands them on
_LONGEST = 12  # letters of the longest gram, marks of the word's ends included
_PLACES = 1 << 18  # bound on the frequent grams of one length


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slip_every: int = 0) -> DataFrame:
    """How often each word occurs in the corpus: ``word`` and ``n``.

    Words are runs of Latin letters, with A-Z as a-z. NULL texts have none.
    ``slip_every`` plants known misspellings for measuring: wherever a checksum of
    the document's id (NULL: empty) and the word is divisible by it, that word
    lacks one letter throughout the document, and counts as what is left.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_counter(slip_every), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(counts: DataFrame, shortest: int = 6, rarest: int = 5, factor: int = 5) -> DataFrame:
    """The accepted form of each word among those that differ from it by one letter inserted, deleted or replaced.

    Takes distinct words with their counts; those of fewer than ``shortest``
    letters or ``rarest`` occurrences are left out. ``form`` is the most frequent
    word one edit away (of equals, the first in code-point order) if it is at
    least ``factor`` times as frequent, else NULL. ``root`` follows forms to the
    last one. ``n_near`` counts the words one edit away.
    """
    if shortest < 4:
        raise ValueError("words need four letters at least, for three grams")
    words = reliable_checkpoint(counts.where((F.length("word") >= shortest) & (F.col("n") >= rarest)).select("word", "n"))
    links = near_words(words)
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    table = words.join(best, "word", "left").withColumn("most", -F.col("best.less"))
    accepted = F.col("most") >= factor * F.col("n")
    table = reliable_checkpoint(table.select(
        "word", F.when(accepted, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("most")).alias("form_n")))
    return table.join(_roots(table), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame, crowd: int = 64) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: ``word``, ``near`` and ``near_n``.

    Grams found at more than ``crowd`` places of the distinct words count as
    frequent; with very many words, at more than their 2^18th part, which bounds
    the dictionary.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, crowd))
    shelf = words.mapInArrow(_shelver(frequent), "grams string, near string, near_n long")
    asked = words.mapInArrow(_asker(frequent), "grams string, word string, n long")
    key = F.xxhash64("grams").alias("key")
    met = asked.select(key, "word", "n").join(shelf.select(key, "near", "near_n"), "key")
    # Of two words of one length, only the first asks.
    met = met.where((F.length("word") < F.length("near")) | (F.col("word") < F.col("near")))
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def frequent_grams(words: DataFrame, crowd: int) -> dict[str, int]:
    """Grams found at more places than ``crowd`` and how often, length by length: only frequent ones are read further."""
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    crowd, found, last = max(crowd, places // _PLACES), {}, None
    for size in range(2, _LONGEST):
        grams = words.mapInArrow(_gram_counter(size, last), "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        last = {r["gram"]: r["n"] for r in grams.where(F.col("n") > crowd).collect()}
        if not last:
            break
        found |= last
    return found


def grams(word: str, kind: int, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """Place and gram wherever one is read when words of ``kind`` letters look up words of this one's length.

    No gram is longer than a third of such a word with the marks of its ends, so
    that three always fit. Words of 22 letters and more are read at a few places only.
    """
    marked, step = f"^{word}$", 1 if kind < 22 else kind // 6
    most = min(_LONGEST, (kind + 2) // 3 - step + 1)
    moved = len(word) - kind  # a letter before it moves a gram by one place
    out = []
    for place in range(len(marked) - 1):
        if place % step <= moved:
            for end in range(place + 2, min(place + most, len(marked)) + 1):
                if end - place == most or marked[place:end] not in frequent:
                    out.append((place, marked[place:end]))
                    break
    return out


def three_rare_grams(word: str, frequent: dict[str, int]) -> tuple[tuple[int, str], ...]:
    """Three grams of a word that do not overlap and lead to the fewest words."""
    own = [(frequent.get(gram, 1), place, place + len(gram), gram) for place, gram in grams(word, len(word), frequent)]
    best = None
    for i, (a, _, a_end, _) in enumerate(own):
        for j in range(i + 1, len(own)):
            b, b_place, b_end, _ = own[j]
            if b_place >= a_end and (best is None or a * b < best[0]):
                for k in range(j + 1, len(own)):
                    c, c_place, _, _ = own[k]
                    if c_place >= b_end and (best is None or a * b + (a + b) * c < best[0]):
                        best = (a * b + (a + b) * c, i, j, k)
    return tuple((own[i][1], own[i][3]) for i in best[1:])


def _roots(table: DataFrame) -> DataFrame:
    """Follow forms to the last: each turn doubles the steps taken, until every word has arrived."""
    ahead = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = reliable_checkpoint(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not ahead.where("moved").limit(1).count():
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def _counts(counter: Counter, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counter), pa.string()), pa.array(list(counter.values()), pa.int64())], names=[name, "n"])


def _counter(slip_every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch.column("id"), batch.column("text")):
                # Bytes turn only A-Z into small letters.
                own = Counter(_WORD.findall((text.as_py() or "").encode().lower().decode()))
                if slip_every:
                    start = zlib.crc32(f"{key.as_py()}:".encode())
                    for word in [w for w in own if zlib.crc32(w.encode(), start) % slip_every == 0]:
                        at = zlib.crc32(word.encode(), start) % len(word)
                        total[word[:at] + word[at + 1 :]] += own.pop(word)
                total.update(own)
                if len(total) > _DISTINCT:
                    yield _counts(total, "word")
                    total.clear()
        total.pop("", None)
        yield _counts(total, "word")

    return run


def _gram_counter(size: int, shorter: dict[str, int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                marked = f"^{word}$"
                own = [marked[p : p + size] for p in range(len(marked) - size + 1)]
                total.update(own if shorter is None else [g for g in own if g[:-1] in shorter])
        yield _counts(total, "gram")

    return run


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, kinds)], names=names)


def _shelver(frequent):
    """Put every word under all pairs of its grams, once for words of its own length and once for those one letter shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _few(batches):
            rows = []
            for word, n in chunk:
                for more in (0, 1):
                    own = grams(word, len(word) - more, frequent.value)
                    rows += [(f"{len(word)} {more} {p} {g} {q} {h}", word, n) for p, g in own for q, h in own if q >= p + len(g)]
            yield _rows(rows, ["grams", "near", "near_n"])

    return run


def _asker(frequent):
    """Look up the pairs among three grams of every word.

    Longer words have their additional letter behind both grams, between them or before them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _few(batches):
            rows = []
            for word, n in chunk:
                a, b, c = three_rare_grams(word, frequent.value)
                for (p, g), (q, h) in ((a, b), (a, c), (b, c)):
                    rows += [(f"{len(word) + more} {more} {p + first} {g} {q + second} {h}", word, n) for more, first, second in ((0, 0, 0), (1, 0, 0), (1, 0, 1), (1, 1, 1))]
            yield _rows(rows, ["grams", "word", "n"])

    return run


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple[str, int]]]:
    """Words with their counts, some hundreds at a time, as each fills many rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield zip(part.column("word").to_pylist(), part.column("n").to_pylist())
