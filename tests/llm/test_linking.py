"""Groups of near copies against a comparison of all pairs."""

import random

import pytest

from formline.llm import jaccard_join
from formline.llm.shingles import alike, shingle_set


def edited_copies(seed: int) -> list[str]:
    """Made-up texts: families in which each text edits an earlier one, many of them just too far apart to link."""
    rnd = random.Random(seed)
    texts = []
    for family, length in enumerate((150, 150, 40, 400)):
        own = [[f"f{family}w{k}" for k in range(length)]]
        for _ in range(120):
            words = list(own[0] if rnd.random() < 0.7 else rnd.choice(own))
            for _ in range(rnd.randint(0, length // 20)):
                at = rnd.randrange(len(words))
                words[at:at + rnd.randint(0, 2)] = [f"x{rnd.randrange(200)}"] * rnd.randint(0, 2)
            own.append(words)
        texts += [" ".join(words) for words in own]
    return texts


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    texts = edited_copies(percent)
    sets = [shingle_set(t, words) for t in texts]
    group = list(range(len(texts)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if root(i) != root(j) and alike(sets[i], sets[j], percent):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.join_similar(docs, words, percent).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert 20 < len(set(found.values())) < len(texts) - 20
