from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session", autouse=True)
def workers_find_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up documents: originals, edited and exact copies, and odd rows (NULL, empty, blank, short, repeated)."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "os", "UT", "é")]
    rows: list[tuple] = []
    for i in range(60):
        own = [draw.choice(words) for _ in range(draw.choice([3, 6, 40, 120]))]
        rows.append((len(rows), " ".join(own)))
        for _ in range(draw.choice([0, 0, 1, 4])):
            copy = list(own)
            for _ in range(draw.choice([0, 1, 2, 8])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows), draw.choice([" ", "\n", "  "]).join(copy)))
    rows += [(len(rows) + k, t) for k, t in enumerate([None, "", " \t\n", "one", "ONE", "word " * 5000])]
    return [*rows, rows[0], rows[3], (None, rows[5][1])]
