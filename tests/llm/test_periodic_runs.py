"""Periodic runs against a comparison of every text with itself at every distance."""

from __future__ import annotations

import random

from arrears.llm.periodic_runs import periodic_runs, summary


def _brute(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _made_up(rng: random.Random) -> str:
    """Words of a small alphabet with repeated stretches, some of them with a repeat inside or a changed word."""
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([0, 10, 200]))]
    for _ in range(rng.randint(0, 4)):
        base = [rng.choice("xyz") for _ in range(rng.randint(1, 50))]
        if rng.random() < 0.4:
            base = [base[i % min(3, len(base))] for i in range(len(base))] + ["end"]
        at, length = rng.randint(0, len(words)), rng.randint(2 * len(base), 6 * len(base))
        words[at:at] = [base[i % len(base)] for i in range(length)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts = {i: _made_up(rng) for i in range(300)}
    texts[300] = "one two\n" * 5000 + "three"
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    total = 0
    for row in periodic_runs(rows).collect():
        words = texts[row.doc_id].split()
        want = _brute(words) if row.doc_id < 300 else [(0, 10_000, 2)]
        assert [tuple(r) for r in row.runs] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(want)
    assert total > 200


def test_most_repeated_run_and_odd_rows(spark, docs, no_docs, texts):
    text = " ".join(["a b c"] * 10 + ["-"] + ["d e"] * 15 + ["+"] + ["f g"] * 15)
    found = summary(periodic_runs(spark.createDataFrame([(1, text), (1, text), (None, None), (2, "")], "doc_id bigint, text string"))).collect()
    assert sorted((str(r.doc_id), r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found if r.n_runs) == [("1", 3, 31, 30, 2, 15_000)] * 2
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in found if not r.n_runs] == [(None,) * 4] * 2
    assert {r.doc_id: len(r.collapsed.split()) for r in periodic_runs(docs).collect()} == {i: len((t or "").split()) for i, t in texts.items()}
    assert periodic_runs(no_docs).count() == 0
