"""Classifiers on held-out rows, benchmark passages, sharding and mixing against exact results."""

from __future__ import annotations

import random
import re
import zlib

from ridelake.llm.decontaminate import mark_contamination, without_spans
from ridelake.llm.language_id import fit_languages, identify_languages
from ridelake.llm.quality import fit_quality, score_quality
from ridelake.llm.sharding import assign_shards


def words(text: str | None) -> list[bytes]:
    return [w.lower() for w in re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode())]


def test_benchmark_passages_match_a_plain_search(spark, texts, monkeypatch):
    long = [t for _, t in texts if t and len(t.split()) >= 40]
    items = [(1, " ".join(long[0].split()[4:30])), (2, " ".join(long[1].split()[:13])), (3, "ONE"), (4, ""), (5, None), (6, "never seen anywhere"),
             (None, long[2]), (7, " ".join(long[0].split()[10:24]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, items int")
    phrases: dict = {}
    for item, text in items:
        own = words(text)
        for k in range(max(min(1, len(own)), len(own) - 12)):
            phrases.setdefault(tuple(own[k : k + 13]), set()).add(item)
    for block_words in (1 << 20, 1):  # all items at once, and one block for each
        monkeypatch.setattr("ridelake.llm.decontaminate.BLOCK_WORDS", block_words)
        for row in mark_contamination(docs, benchmark).collect():
            own, hit, found = words(row["text"]), set(), set()
            for phrase, owners in phrases.items():
                for k in range(len(own) - len(phrase) + 1):
                    if tuple(own[k : k + len(phrase)]) == phrase:
                        hit.update(range(k, k + len(phrase)))
                        found |= owners - {None}
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(found))
            rest = words(without_spans(row["text"], [(s["start"], s["stop"]) for s in row["spans"]]))
            assert rest == [w for i, w in enumerate(own) if i not in hit]


def spoken(draw: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(draw.choice(syllables.split()) for _ in range(draw.randint(1, 3))) for _ in range(n))


LANGUAGES = {"aa": "th er ing wh ou ly", "bb": "sch ein ü ung ich", "cc": "ção ez que ll os"}


def spoken_rows(draw: random.Random, n: int) -> list[tuple]:
    return [(i, spoken(draw, LANGUAGES[lang], draw.choice([5, 40, 300])), lang) for i in range(n) for lang in [draw.choice(list(LANGUAGES))]]


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    train = spark.createDataFrame([*spoken_rows(draw, 200), (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 34 !", "und")]
    test = spoken_rows(draw, 100) + odd
    rows = identify_languages(spark.createDataFrame(test, "doc_id long, text string, lang string"), fit_languages(train)).collect()
    assert len(rows) == len(test) and all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows)
    assert sum(r["lang_accepted"] for r in rows) == 100
    far = spark.createDataFrame([(1, "пример совсем другого письма " * 40)], "doc_id long, text string")
    assert not identify_languages(far, fit_languages(train)).first()["lang_accepted"]
    assert identify_languages(far, fit_languages(train.limit(0))).first()["lang_pred"] == "und"


def test_quality_of_held_out_texts(spark):
    draw = random.Random(4)

    def rows(n: int) -> list[tuple]:
        good = [(spoken(draw, LANGUAGES["aa"], 60).capitalize() + ".", 1) for _ in range(n)]
        return good + [(draw.choice([str.upper, lambda t: t.replace(" ", "*** ")])(t), 0) for t, _ in good[: n // 3]]

    model = fit_quality(spark.createDataFrame([*rows(150), (None, 1), ("x", None)], "text string, quality int"))
    test = rows(60)
    scored = score_quality(spark.createDataFrame([*test, (None, 1), ("", 1)], "text string, quality int"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert sum((r["score"] >= 0.5) == r["quality"] for r in scored[: len(test)]) >= 0.95 * len(test)
    one_class = fit_quality(spark.createDataFrame([("a b", 1)], "text string, quality int"))
    assert 0.5 < score_quality(spark.createDataFrame([("c",)], "text string"), one_class).first()["score"] < 1


def least_capacity(sizes: list[int], shards: int) -> int:
    def fits(capacity: int) -> bool:
        used, left = 1, capacity
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left -= size
        return used <= shards

    return next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))


def test_shards_are_as_even_as_possible(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for shards in (1, 4, 16):
        rows = assign_shards(docs, shards).collect()
        assert len(rows) == len(texts)
        home: dict = {}
        for r in rows:
            assert home.setdefault((r["text_crc32"], r["size"]), r["shard"]) == r["shard"] < shards
        for shard in {r["shard"] for r in rows}:
            slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert slots == list(range(len(slots)))
        order = spark.createDataFrame(texts, "doc_id long, text string").selectExpr(
            "shiftrightunsigned(xxhash64(coalesce(text, '')), 1) as h", "octet_length(coalesce(text, '')) + 1 as n").groupBy("h").sum("n").orderBy("h").collect()
        largest = max(sum(r["size"] for r in rows if r["shard"] == s) for s in range(shards))
        assert largest == least_capacity([r[1] for r in order], shards)
    checks = {(r["doc_id"], r["text_crc32"]) for r in assign_shards(docs).collect()}
    assert checks == {(i, zlib.crc32((t or "").encode())) for i, t in texts}
    assert assign_shards(docs.limit(0)).count() == 0
