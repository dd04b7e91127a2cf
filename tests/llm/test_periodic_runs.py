"""Periodic runs against a plain search for every period, on made-up texts."""

from __future__ import annotations

import random

from mezze.llm import periodic_runs as pr


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by comparing the text with itself at every distance."""
    found, n = {}, len(words)
    for period in range(1, n // pr.LEAST_TIMES + 1):
        start = 0
        for i in range(n - period + 1):
            if i < n - period and words[i] == words[i + period]:
                continue
            length = i - start + period
            if length >= max(pr.LEAST_WORDS, pr.LEAST_TIMES * period):
                found.setdefault((start, length), period)  # a multiple of the smallest period spans the same words
            start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng: random.Random) -> str:
    words = []
    for _ in range(rng.randrange(6)):
        block = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
        words += block * rng.choice([1, 1, 3, 4, 9, 25])
        words = words[: len(words) - rng.randrange(3)]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(1500)]
    got = pr.runs_of_texts(texts)["runs"]
    want = [plain_runs(text.split()) for text in texts]
    assert [[tuple(run.values()) for run in runs] for runs in got] == want
    assert sum(map(len, want)) > 500


def test_a_very_long_text_beside_short_ones():
    words = [f"w{i}" for i in range(70_000)]
    text = " ".join(words * 4 + ["end"])
    got = pr.runs_of_texts(["x " * 24, text, None, "x " * 23])
    assert [[tuple(run.values()) for run in runs] for runs in got["runs"]] == [[(0, 24, 1)], [(0, 280_000, 70_000)], [], []]
    assert got["collapsed"] == ["x", " ".join(words + ["end"]), "", " ".join("x" * 23)]


def test_odd_rows_and_report(spark):
    # Made-up rows: a null id, a repeated one, a null text, and columns whose names the job uses itself.
    rows = [(None, "a b " * 20, "x"), (1, None, "y"), (1, "", "z"), (2, "é x " * 30 + "end " + "u v w " * 10, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = {(r.doc_id, r.n_runs): r for r in pr.run_report(docs).collect()}
    assert sorted(got, key=str) == [(1, 0), (2, 2), (None, 1)]
    assert got[1, 0].start is None and got[1, 0].runs_sha256 == got[1, 0].collapsed_sha256
    top = got[2, 2]  # the no-break space is no white space here
    assert (top.start, top.length, top.period, top.exponent_milli) == (0, 30, 1, 30_000)
    assert pr.run_report(docs.limit(0)).count() == 0


def test_the_run_with_most_periods(spark):
    runs = [dict(start=9, length=31, period=10), dict(start=50, length=62, period=20), dict(start=0, length=30, period=10)]
    df = spark.createDataFrame([(runs,)], "runs array<struct<start:long,length:long,period:long>>")
    assert tuple(df.select(pr.most_periods(df.runs).alias("r")).first().r) == (9, 31, 10)
