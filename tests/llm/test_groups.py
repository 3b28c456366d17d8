"""Similar texts, repeated lines, linked vectors and connected groups against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np

from ridelake.llm import cell_counts
from ridelake.llm import ngram_join as N
from ridelake.llm.components import connected_components
from ridelake.llm.line_dedup import drop_repeated_lines
from ridelake.llm.ngram_join import similar_groups
from ridelake.llm.vector_groups import SmallWorld, link_vectors


def groups_of(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_agree_in_one_task_and_many(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)] + [(300, 300)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    low = groups_of(301, links)
    expected = sorted((i, low[i]) for i in {x for a, b in links if a != b for x in (a, b)})
    for in_one_task in (1000, 0):
        assert sorted(map(tuple, connected_components(frame, in_one_task).collect())) == expected
    assert connected_components(frame.limit(0)).count() == 0


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(min(1, len(words)), len(words) - 4))}


def test_similar_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string").repartition(5)
    found = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect())
    sets = [shingles(t) for _, t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    assert links
    low, least = groups_of(len(sets), links), {}
    for i, (doc, _) in enumerate(texts):
        if doc is not None:
            least[low[i]] = min(doc, least.get(low[i], doc))
    assert found == Counter((doc, len(sets[i]), least.get(low[i])) for i, (doc, _) in enumerate(texts))
    assert similar_groups(docs.limit(0)).count() == 0


def test_repeated_lines_keep_their_first_occurrence(spark):
    # Made-up lines for the test.
    common = "this notice stands at the head of every single page of the site"
    near = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame(
        [(1, f"{common}\nfirst own line of text\n\nshort one\n没有空格的一行文字"), (2, f"second own line of text\n{common.upper()}\nShort one\nonly here\n没有空格的一行文字"), (3, near), (4, near.replace("word77 ", "other ")),
         (5, None), (6, ""), (7, f"{common}\n{common}")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    assert rows[1]["text"] == f"{common}\nfirst own line of text\n\nshort one\n没有空格的一行文字" and rows[1]["n_lines"] == 5
    # One of five words differs from the first document's own line, which is just similar enough.
    assert rows[2]["text"] == "only here" and rows[2]["n_removed"] == 4
    assert rows[3]["text"] == near and rows[4]["text"] == ""
    assert rows[5]["text"] is None and rows[5]["n_lines"] == 0 and rows[6]["text"] == ""
    assert rows[7]["text"] == "" and rows[7]["n_removed"] == 2
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def word_edits(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_similar_lines_of_every_length_match_all_pairs(spark):
    draw = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in "aeiou"]  # made-up words for the test
    lines: list[list[str]] = []
    for size in range(4, 41):
        line = [draw.choice(words) for _ in range(size)]
        lines.append(line)
        for most in (size // 5, size // 5 + 1):
            copy = list(line)
            for _ in range(most):
                at = draw.randrange(len(copy))
                copy[at : at + draw.randint(0, 1)] = draw.choice([[], [draw.choice(words)]])
            lines.append(copy)
    links = [(i, j) for j, y in enumerate(lines) for i, x in enumerate(lines[:j])
             if abs(len(x) - len(y)) <= 10 and 5 * word_edits(x, y) <= max(len(x), len(y))]
    assert len(links) > 30
    low = groups_of(len(lines), links)
    rows = drop_repeated_lines(spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in rows if r["n_removed"]} == {i for i, first in enumerate(low) if i != first}


def test_a_graph_that_fails_its_audit_is_not_used():
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors = np.vstack([vectors, vectors[:700] + 0.01])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(vectors)
    graph.layers = [np.full_like(links, -1) for links in graph.layers]  # no vector leads to another
    graph.widen(0.98, 0.99)
    found = set(zip(*(x.tolist() for x in graph.search(vectors[:500], 0.98))))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(vectors[:500] @ vectors.T >= 0.98)))) and len(found) >= 1000


def test_linked_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(300, 16))
    close = base[:40].repeat(4, axis=0) + random_.normal(size=(160, 16)) * 0.06
    vectors = np.vstack([base, close, base[:5], 3 * base[5:6]]).astype(np.float32)
    labels = [int(i % 2) for i in range(300)] + [int(i // 4 % 2) for i in range(160)] + [int(i % 2) for i in range(6)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0].tolist(), None), (904, [None] * 16, 0), (905, [], 0)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = (exact @ exact.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    counts = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.95 * linked.sum() > 100
    low = groups_of(len(rows), list(zip(*(x.tolist() for x in np.nonzero(linked)))))
    assert np.mean([found[i]["component_id"] == low[i] for i in range(len(rows))]) > 0.98
    for i, _, _ in odd:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_frequency_levels_leave_the_tasks_as_single_bytes(spark):
    counts = np.arange(N.COUNTERS, dtype=np.int64)
    parts = spark.createDataFrame(list(zip(range(cell_counts.PARTS), cell_counts.pack(counts))), cell_counts.SCHEMA)
    tracemalloc.start()
    levels = N._levels(parts.union(parts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (levels == np.minimum(255, np.log1p(2 * counts) * 8).astype(np.uint8)).all()
    assert peak < 8 * N.COUNTERS  # less than the sums themselves take
