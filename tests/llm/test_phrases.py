"""Phrases against a plain count of all word sequences. The texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.llm import phrases

SCHEMA = "text string, lang string, n int"


def expected(rows: list[tuple], longest: int, least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(own)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(own[i : i + k]) for i in range(len(own) - k + 1))
    out = set()
    for lang, seen in counts.items():
        phrase = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        table = []
        for p, a in phrase.items():
            score, _, left, right = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 2 * n >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, n in phrase.items()):
                table.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(table)[:top])}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(11)
    words = [*"abcdefgh", "É", "ÉA", "zu b", "Ab"]
    out = [("".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(draw.choice([3, 30, 300]))), draw.choice(["xx", "yy", None, ""]), i)
           for i in range(300)]
    return [*out, out[0], (None, "xx", 0), ("", "xx", 0), (" .\t, ", "zz", 0), ("new york " * 3000, "yy", 0)]


@pytest.mark.parametrize(("longest", "least", "top", "task"), [(3, 10, 2000, 1_000_000), (3, 10, 7, 40), (4, 3, 2000, 40), (2, 1, 2000, 1000)])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, longest, least, top, task):
    monkeypatch.setattr(phrases, "_TASK_ROWS", task)  # many tasks, so that phrases go on from one range to the next
    monkeypatch.setattr(phrases, "_CHUNK", 2000)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), longest=longest, least=least, top=top).collect()
    got = {tuple(r) for r in found}
    want = expected(rows, longest, least, top)
    assert len(found) == len(got) and got == want and {w[0] for w in want} >= {"xx", "yy", "und", ""}


def test_names_of_languages_are_words_too(spark):
    rows = [("en. en passant. " * 12, "de", 0), ("de. de facto. " * 15, "en", 1)] * 2
    assert {tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()} == expected(rows, 3, 10, 2000)


def test_no_rows_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequent_parts_survive_the_sort():
    draw = np.random.default_rng(3)
    keys = draw.integers(-1, 4, (500, 3))
    keys[keys[:, 0] < 0, 1] = -1
    keys[keys[:, 1] < 0, 2] = -1
    weights = draw.integers(1, 5, 500)
    sums: Counter = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        for depth in range(1, 4):
            if row[depth - 1] >= 0:
                sums[tuple(row[:depth])] += weight
    got = {tuple(keys[row, :depth].tolist()): weight for row, depth, weight in phrases.equal_parts(keys, weights, 30)}
    assert {k: v for k, v in got.items() if v >= 30} == {k: v for k, v in sums.items() if v >= 30}
    assert all(sums[k] == v for k, v in got.items())
