"""Personal data against plain Python, on made-up texts with numbers and addresses that belong to nobody."""

import random
import re
import time

from formline.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text, re.A):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_of_random_texts(spark):
    draw = random.Random(11)
    parts = ["a", "@", ".", "-", "1", "25", "4111 1111 1111 1111", "+1 (319) 555-", " ", "5132", "x@y.zz", "10.0.0.1", "é😀", "(", ")", "+", "256", "\n", "_"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(800)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    for r in pii.find_spans(docs).collect():
        assert [tuple(x) for x in r.base] == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]
        order = [(pii.KINDS.index(x.kind), x.start, x.end) for x in r.spans]
        assert order == sorted(order) and {tuple(x) for x in r.base} <= {tuple(x) for x in r.spans}


def test_rows_that_share_an_id_are_masked_each_at_its_own_places(spark):
    docs = spark.createDataFrame([(1, "ask a@b.example now"), (1, "or, if you can, c@d.example"), (1, "ask a@b.example now"), (None, "10.0.0.1"), (None, None)],
                                 "doc_id long, text string")
    got = sorted((r.text for r in pii.redact(docs).collect()), key=str)
    assert got == [None, "[IP]", "ask [EMAIL] now", "ask [EMAIL] now", "or, if you can, [EMAIL]"]


def test_a_text_of_very_many_numbers(spark):
    docs = spark.range(1).selectExpr("id doc_id", "repeat('10.20.30.40, é ', 20000) text")
    start = time.monotonic()
    masked = pii.redact(docs).first().text
    assert masked == "[IP], é " * 20000
    assert time.monotonic() - start < 60
