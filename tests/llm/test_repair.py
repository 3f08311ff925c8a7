"""Repairs of conversations against a trial of all edits, on made-up turns."""

import hashlib
import random
import re
from itertools import product

import pandas as pd

from formline.llm import repair

GOOD = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """The cheapest edits of a few turns, the first in ASCII order among equals; turns are initial and fault."""
    best = None
    gaps = ["", "u", "a", "ua", "au"]
    for put in product(gaps, repeat=len(turns) + 1):
        if sum(map(len, put)) > 3:
            continue
        for edits in product(*[["D"] if f in "bd" else ["D", "K", "Ru", "Ra"] for _, f in turns]):
            pattern, letters, cost = put[0], "I" * len(put[0]), 2 * len("".join(put))
            for (role, fault), edit, gap in zip(turns, edits, put[1:]):
                pattern += {"D": "", "K": role}.get(edit, edit[-1]) + gap
                letters += edit[0] + "I" * len(gap)
                cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (fault == "t" and edit != "D")
            if GOOD.fullmatch(pattern) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def repaired(turns):
    blocks = [turns[i:i + repair.BLOCK] for i in range(0, len(turns), repair.BLOCK)]
    frame = pd.DataFrame({"conv_id": "1", "block": range(len(blocks)), "turns": blocks})
    out = next(repair.repaired_blocks(iter([frame]))).to_dict("records")
    return next(repair.repaired_wholes(iter([pd.DataFrame({"conv_id": ["1"], "blocks": [out]})]))).iloc[0]


def test_the_cheapest_repair_in_one_block_and_in_several(monkeypatch):
    draw = random.Random(5)
    for _ in range(150):
        turns = [draw.choice("suuaa?") + draw.choice("---btd") for _ in range(draw.randrange(1, 5))]
        want = cheapest(turns)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        for size in (256, 2, 1):
            monkeypatch.setattr(repair, "BLOCK", size)
            got = repaired(turns)
            assert (got["cost"], got["audit"], got["illegal"]) == (*want, illegal), (turns, size)


def test_conversations_are_reported_and_repaired(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
             (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 6, "assistant", "cut"), (2, None, None, " "),
             (3, 0, "assistant", "\n"), (None, 0, "user", "Anyone?\n"), (5, 0, "tool", "Odd role.")]
    long = [(6, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(700) if k != 301]
    df = spark.createDataFrame([(*t, "extra") for t in turns + long], "conv_id long, turn int, role string, text string, at string")
    every = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, None, 5, 6)], "conv_id long")
    got = {r.conv_id: r for r in repair.repair_report(df, every).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi."))
    assert tuple(got[2]) == (2, 2, 1, 1, 1, 2, 7, "DKDK", digest("user:One.", "assistant:cut"))
    assert tuple(got[3]) == (3, 0, 1, 0, 0, 0, 3, "D", digest(""))
    assert tuple(got[4]) == (4, 0, 0, 0, 0, 0, 0, "", digest(""))
    assert tuple(got[None])[1:-1] == (0, 0, 0, 0, 0, 2, "KI") and got[None].repaired_sha256 == digest("user:Anyone?\n", "assistant:")
    assert got[5].audit == "D" and got[5].cost == 3
    assert (got[6].gaps, got[6].illegal, got[6].cost, got[6].audit) == (1, 1, 2, "K" * 301 + "I" + "K" * 398)
    rows = repair.repair_conversations(df).where("conv_id = 6").orderBy("place").collect()
    assert [r.role for r in rows] == ["user", "assistant"] * 350 and rows[301].text == "" and rows[302].text == "Turn 302."
    assert repair.repair_conversations(df.limit(0)).count() == 0
