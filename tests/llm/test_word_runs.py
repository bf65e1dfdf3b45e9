"""Runs of words against a search of every period, on made-up texts."""

import random

import pytest

from recspark.llm.word_runs import collapse, find_runs, squares, word_runs


def plain_runs(words, min_words, min_copies):
    """Every stretch that keeps a period, for each period that isn't made of a shorter one."""
    runs = []
    for period in range(1, len(words) // min_copies + 1):
        breaks = [i for i in range(period, len(words)) if words[i] != words[i - period]] + [len(words)]
        for before, end in zip([period - 1, *breaks], breaks):
            start = before + 1 - period
            held = words[start:end]
            shorter = any(held[p:] == held[:-p] for p in range(1, period))
            if end > before + 1 and len(held) >= max(min_words, min_copies * period) and not shorter:
                runs.append((start, len(held), period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_words", "min_copies"), [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_a_search_of_every_period(min_words, min_copies):
    rng = random.Random(min_words)
    for _ in range(3000):
        words = rng.choices("abcdef"[: rng.choice([1, 2, 3, 6])], k=rng.randint(0, 40))
        again = rng.choices("abc", k=rng.randint(1, 6)) * 10
        at = rng.randint(0, len(words))
        words[at:at] = again[: rng.choice([0, rng.randint(0, 40)])]
        assert find_runs(words, min_words, min_copies) == plain_runs(words, min_words, min_copies)


def test_squares_are_squares():
    words = random.Random(4).choices([0, 1], k=500)
    found = list(squares(words))
    assert found
    assert all(words[i + 1 - p : i + 1] == words[i + 1 - 2 * p : i + 1 - p] for i, p in found)


def test_collapse_keeps_the_first_copy():
    words = "so it goes on and on and on and on and on until it ends ends ends ends ends ends".split()
    runs = find_runs(words)
    assert runs == [(3, 9, 2), (14, 6, 1)]
    assert " ".join(collapse(words, runs)) == "so it goes on and until it ends"


def test_odd_rows(spark):
    long = " ".join(map(str, range(3000)))
    rows = [(1, None, "x"), (None, "", "x"), (1, " \n\t", "x"), (2, "no " * 7, "x"), (2, "no " * 7, "x"), (3, f"{long} {long} {long} {long}", "x"), (4, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repetition string")
    found = [r.repetition for r in word_runs(docs).collect()]
    assert [r.n_words for r in found] == [0, 0, 0, 7, 7, 12_000, 1]
    assert [[tuple(x) for x in r.runs] for r in found] == [[], [], [], [(0, 7, 1)], [(0, 7, 1)], [(0, 12_000, 3000)], []]
    assert [r.collapsed for r in found] == ["", "", "", "no", "no", long, "a b"]
    assert word_runs(docs.where("false")).count() == 0
