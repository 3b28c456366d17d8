"""Toxicity scores on held-out texts. All texts and bad words here are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from ridelake.llm.toxicity import STRIDE, WINDOW, fit_toxicity, score_toxicity, window_starts

SYLLABLES = "ba den ki lor mu nes pi ra sto tu vel".split()
BAD = ["grobnak", "zuxfit", "qworp"]


def text(draw: random.Random, n: int, bad: bool) -> str:
    words = ["".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 3))) for _ in range(n)]
    for _ in range(max(2, n // 50) if bad else 0):  # bad words come with changing endings
        words[draw.randrange(n)] = draw.choice(BAD) + draw.choice(["", "en", "s"])
    return " ".join(words)


def rows(draw: random.Random, n: int) -> list[tuple]:
    return [(i, text(draw, draw.choice([20, 60, 400]), i % 4 == 0), int(i % 4 == 0)) for i in range(n)]


def test_windows_cover_every_word_once_or_twice():
    counts = np.array([0, 1, WINDOW, WINDOW + 1, 10 * WINDOW, 3])
    starts, of = window_starts(counts)
    for i, n in enumerate(counts.tolist()):
        own = starts[of == i]
        assert own[0] == 0 and own[-1] == max(0, n - WINDOW) and (np.diff(own) <= STRIDE).all() and (np.diff(own) > 0).all()


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(1)
    schema = "doc_id long, text string, toxic int"
    odd = [(900, None, 1), (901, "", 0), (902, "x", None), (903, "x", 7)]
    train = [*rows(draw, 400), *odd]
    model = fit_toxicity(spark.createDataFrame([*train, train[0]], schema), passes=8)
    late = (904, f"{text(draw, 3000, False)} {' '.join(BAD)}", 1)  # the only bad words end a long text
    test = [*rows(draw, 200), late]
    scored = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame([*test, *odd], schema), model).collect()}
    assert len(scored) == len(test) + len(odd) and all(0 <= r["score"] <= 1 for r in scored.values())
    assert sum((scored[i]["score"] >= 0.3) == y for i, _, y in test) >= 0.97 * len(test)
    assert scored[904]["score"] >= 0.3 and scored[901]["score"] == scored[900]["score"] < 0.3
    assert score_toxicity(spark.createDataFrame([], schema), model).count() == 0


def test_without_both_labels_every_text_gets_the_share(spark):
    schema = "text string, toxic int, score string"
    for given, low, high in (([("a b", 0, "s")] * 3, 0, 0.5), ([("a b", 1, "s")] * 3, 0.5, 1), ([], 0.4, 0.6)):
        model = fit_toxicity(spark.createDataFrame(given, schema))
        row = score_toxicity(spark.createDataFrame([("c", 1, "s")], schema), model).first()
        assert low < row["score"] < high and row["toxic"] == 1
