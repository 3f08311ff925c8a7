"""Runs of repeated words against a search of all periods, on made-up texts."""

import random

import numpy as np

from formline.llm import runs


def all_runs(words, min_length=6, min_exponent=4):
    """Every maximal stretch of each period, unless a shorter period explains it."""
    found = []
    for p in range(1, len(words) // min_exponent + 1):
        start = 0
        for end in range(p, len(words) + 1):
            if end == len(words) or words[end] != words[end - p]:
                if end - start >= max(min_length, min_exponent * p):
                    found.append((start, end - start, p))
                start = end - p + 1
    return sorted(r for r in found if not any(
        q < r[2] and s <= r[0] and s + n >= r[0] + r[1] for s, n, q in found))


def test_random_words_of_few_kinds():
    draw = random.Random(3)
    for _ in range(1500):
        words = [draw.choice("ab" if draw.random() < 0.9 else "abc") for _ in range(draw.randrange(40))]
        part = draw.randrange(1, 6)
        words += words[-part:] * draw.randrange(6)
        numbers = np.unique(words, return_inverse=True)[1] if words else np.empty(0, np.int64)
        assert runs.find_runs(numbers, 6, 4) == all_runs(words), words
        assert runs.find_runs(numbers, 2, 2) == all_runs(words, 2, 2), words


def test_documents_with_odd_ones(spark):
    loop = "round and round we go "
    texts = [None, "", "  \n ", "no no no no no", "no no no no no no", "A a A a A a A a", "start " + loop * 5 + "end", "x " * 3000,
             " ".join(f"w{k}" for k in range(500)) + " " + loop * 40, "é x\té x é x\n" * 3, loop * 5]
    rows = [(None if i == 10 else i, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in runs.periodic_runs(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        want = all_runs(words)
        dropped = {k for s, n, p in want for k in range(s + p, s + n)}
        r = found[rows[i][0]]
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    digests = {r.doc_id: r for r in runs.run_digests(docs).collect()}
    assert digests[0].start is None and digests[0].n_runs == 0
    assert (digests[7].start, digests[7].length, digests[7].period, digests[7].exponent_milli) == (0, 3000, 1, 3000000)
    assert runs.periodic_runs(docs.limit(0)).count() == 0
