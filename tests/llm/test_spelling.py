"""Spelling variants against a comparison of all words. The words and texts are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from ridelake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    form: dict = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return out


def variants(draw: random.Random, letters: str, lengths: range, n: int) -> dict[str, int]:
    """Words, edited copies and copies of these, with widely different counts."""
    out = {}
    for _ in range(n):
        word = "".join(draw.choice(letters) for _ in range(draw.choice(lengths)))
        for k in range(draw.choice([1, 3, 6])):
            at, new = draw.randrange(len(word) + 1), draw.choice([*letters, ""])
            out[word] = 5 ** draw.randint(1, 6) + draw.randint(0, 2)
            word = word[:at] + new + word[at + draw.randint(0, 1) :]
    return {w: n for w, n in out.items() if len(w) >= 6}


@pytest.mark.parametrize("crowd", [1, 64])
def test_all_near_words_are_found(spark, crowd, monkeypatch):
    draw = random.Random(2)
    counts = variants(draw, "ab", range(6, 9), 60) | variants(draw, "abcdeé", range(6, 15), 150) | variants(draw, "xyzÿ", range(20, 90), 40)
    defaults = spelling.near_words.__defaults__
    monkeypatch.setattr(spelling.near_words, "__defaults__", (crowd,))
    table = spark.createDataFrame([*counts.items(), ("abcdef" * 9000, 7), ("abcdef" * 9000 + "a", 70), ("short", 99), ("rareword", 4)], "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert defaults == (64,) and got.pop("abcdef" * 9000)[:1] == ("abcdef" * 9000 + "a",) and got.pop("abcdef" * 9000 + "a")[3] == 1
    assert got == expected(counts)


def test_words_are_counted_with_planted_slips(spark, texts):
    docs = spark.createDataFrame([*texts, (1, "ÀB-Été x×y 12a")], "doc_id long, text string")
    for every in (0, 3):
        want: Counter = Counter()
        for i, text in [*texts, (1, "ÀB-Été x×y 12a")]:
            for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                check = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
                if every and check % every == 0:
                    word = word[: check % len(word)] + word[check % len(word) + 1 :]
                want[word] += 1
        want.pop("", None)
        assert {r["word"]: r["n"] for r in spelling.word_counts(docs, slip_every=every).collect()} == want
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
    with pytest.raises(ValueError, match="four letters"):
        spelling.spelling_variants(spelling.word_counts(docs), shortest=3)
