"""Mixing sources: targets against a plain version, draws and whole copies, on made-up documents."""

from collections import Counter, defaultdict

import pytest

from formline.llm import mixing


def plain_targets(sizes):
    """Shares by weights 1, 2, 3, ..., excess handed on until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, full = dict.fromkeys(names, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-9:
        takers = [s for s in names if s not in full]
        for s in takers:
            target[s] += left * weight[s] / sum(weight[t] for t in takers)
        left = 0.0
        for s in takers:
            if target[s] > 3 * sizes[s]:
                left, target[s] = left + target[s] - 3 * sizes[s], 3.0 * sizes[s]
                full.add(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (i * 37 % 90 + 1), "big" if i % 3 else f"s{i % 11}") for i in range(3000)]
    rows += [(5000, "few words here", "tiny"), (5001, None, "nothing"), (5002, "without a source", None), (5003, "", "big"), (None, "no id", "s1")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, source string, copies string")


def test_targets_and_taken_words(docs):
    rows = docs.select("doc_id", "text", "source").collect()
    size = lambda text: len((text or "").split())
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += size(r.text)
    want = plain_targets(sizes)
    source = {r.doc_id: r.source for r in rows}
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows)
    taken = Counter()
    for r in plan:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s]) and 0 <= r.copies <= 3
        rate = r.target / r.source_size if r.source_size else 0
        assert r.copies in (int(rate), int(rate) + 1) or rate == int(rate)
        taken[s] += r.size * r.copies
    for s in want:
        assert abs(taken[s] - want[s]) <= max(0.01 * want[s], 90), s


def test_reruns_agree_and_the_mix_holds_whole_copies(docs):
    plan = mixing.mix_plan(docs)
    key = lambda r: (r.doc_id or -1, r.copies)
    assert sorted(map(key, plan.collect())) == sorted(map(key, mixing.mix_plan(docs.repartition(7)).collect()))
    mix = mixing.mixed_documents(docs, plan)
    assert mix.columns == [*docs.columns, "copy"]
    assert Counter(r.doc_id for r in mix.collect()) == Counter({r.doc_id: r.copies for r in plan.collect() if r.copies})
    assert mixing.mix_plan(docs.limit(0)).count() == 0
