"""Repeated paragraphs and passages against a comparison of all word runs, on made-up texts."""

import random
import re
from collections import defaultdict

from formline.llm import paragraphs

own = lambda name, n: " ".join(f"{name}{k}" for k in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kind string")


def spans(rows, kind):
    return sorted((r.doc_id, r.start, r.end, r.n_words, r.first_id, r.kept) for r in rows if r.kind == kind)


def test_equal_documents_alike_lines_and_short_ones(spark):
    base = own("w", 60)
    texts = [base, base.upper(), f"{base} more\n{own('x', 9)}", None, "", own("short", 49), own("short", 49), own("own", 70) + "\n" + own("own", 70)]
    rows = paragraphs.repeated_text(frame(spark, texts)).collect()
    n = len(base)
    assert spans(rows, "document") == [(0, 0, n, 60, 0, True), (1, 0, n, 60, 0, False)]
    assert spans(rows, "paragraph") == [(0, 0, n, 60, 0, True), (2, 0, n + 5, 61, 0, False)]
    assert spans(rows, "passage") == [(0, 0, n, 60, 0, True), (2, 0, n, 60, 0, False)]
    assert paragraphs.repeated_text(frame(spark, texts).limit(0)).count() == 0


def test_lines_with_some_changed_words_are_found_as_a_group(spark):
    words = own("w", 200).split(" ")
    changed = lambda *at: " ".join(f"new{k}" if k in at else w for k, w in enumerate(words))
    texts = [own("a", 9) + "\n" + changed(40, 120), own("b", 9) + "\n" + changed(80, 160), own("c", 200)]
    rows = paragraphs.repeated_text(frame(spark, texts)).collect()
    assert [(d, f, k) for d, _, _, _, f, k in spans(rows, "paragraph")] == [(0, 0, True), (1, 0, False)]
    assert not spans(rows, "passage")


def test_passages_are_found_across_line_ends_and_amid_other_text(spark):
    draw = random.Random(7)
    phrases = [[f"p{i}_{k}" for k in range(draw.randrange(3, 30))] for i in range(12)]
    texts = []
    for i in range(60):
        words = [f"d{i}_{k}" for k in range(draw.randrange(20))]
        for _ in range(draw.randrange(9)):
            words += draw.choice(phrases) if draw.random() < 0.8 else [f"é{draw.randrange(9)}"]
        texts.append("".join(w + draw.choice(["  ", "\n", " ", " ", " ", "\t"]) for w in words))
    length = 12
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(len(words) - length + 1):
            holders[tuple(words[k:k + length])].add(i)
    rows = paragraphs.repeated_text(frame(spark, texts), passage=length).collect()
    for i, text in enumerate(texts):
        words, at = text.split(), [m.span() for m in re.finditer(r"\S+", text)]
        want = {k + j for k in range(len(words) - length + 1) if len(holders[tuple(words[k:k + length])]) > 1 for j in range(length)}
        found = {k for r in rows if r.doc_id == i and r.kind != "paragraph" for k, (a, b) in enumerate(at) if r.start <= a and b <= r.end}
        assert found == want, i
        for r in (r for r in rows if r.doc_id == i and r.kind == "passage"):
            first = texts[r.first_id][r.first_start:].split()[:length]
            assert first == text[r.start:r.end].split()[:length] and r.n_words == len(text[r.start:r.end].split())
            assert r.first_id == min(holders[tuple(first)])
