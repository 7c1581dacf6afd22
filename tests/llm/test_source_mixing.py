"""Source mixing against a plain computation of the targets (all texts are made up for the tests)."""

from __future__ import annotations

import random

import pytest

from reptier.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict, weights: tuple, total: float, epochs: int) -> dict:
    """Deal the words by weight, take back what is above the limit, deal it again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = total - sum(epochs * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: epochs * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > epochs * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    sources = ["b", "a", "B", "é", "", None, "zz", "one document"]
    rows = [(i % 190, " \t".join(["word"] * rng.randint(0, 60)), rng.choice(sources[:7]), "clash") for i in range(400)]
    rows += [(1000, "word " * 900, "one document", None), (1001, None, "a", None), (None, "no id", "a", None), (None, "no id", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = mix_sources(docs, weights=(5.0, 2.0, 1.0), mix_size=1.5, epochs=2).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = plain_targets(sizes, (5.0, 2.0, 1.0), 1.5 * sum(sizes.values()), 2)
    taken = dict.fromkeys(sizes, 0)
    for row in got:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(expected[row.source])
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    again = mix_sources(docs.repartition(3), weights=(5.0, 2.0, 1.0), mix_size=1.5, epochs=2).collect()
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(got, key=key) == sorted(again, key=key)
    other = mix_sources(docs, seed=1).collect()
    assert sorted(map(key, other)) != sorted(map(key, got))


def test_sources_without_words_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "", "a", ""), (2, None, None, "")], SCHEMA)
    assert [(r.size, r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_more_asked_than_there_is(spark):
    docs = spark.createDataFrame([(1, "one two", "a", ""), (2, "three", "b", "")], SCHEMA)
    assert {r.doc_id: r.taken for r in mix_sources(docs, mix_size=9.0).collect()} == {1: 4, 2: 2}
