"""Positions and attention of the token stream, against each conversation encoded alone."""

import os

import numpy as np

from formline.llm import bpe, chat

# Made-up turns: shared openings, a branch inside another, one conversation that is the start of another, odd rows.
TURNS = [
    (1, 0, "user", "Which way to the station?"), (1, 1, "assistant", "Left, then right."), (1, 2, "user", "Thanks."),
    (2, 0, "user", "Which way to the station?"), (2, 1, "assistant", "Left, then right."), (2, 2, "user", "How far?"),
    (2, 3, "assistant", "Ten minutes."),
    (3, 0, "user", "Which way to the station?"), (3, 1, "assistant", "Take the bus."),
    (4, 0, "user", "Which way to the station?"), (4, 1, "assistant", "Left, then right."),
    (5, 0, "system", "Be brief."), (5, 1, "user", None), (5, 2, "assistant", "<|end|> is a control string."),
    (6, 0, "user", "Which way to the station?"), (6, 1, "assistant", "Left, then right."), (6, 2, "user", "How far?"),
    (6, 3, "assistant", "Two stops."),
]


def test_every_token_sees_its_conversation_alone(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = bpe.encoding(ranks)
    paths = chat.conversation_paths(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string"))
    segments = {r.key: r for r in chat.build_segments(paths, ranks).collect()}
    stream = np.full(sum(len(s.ids) for s in segments.values()), -1)
    for s in segments.values():
        assert (stream[s.start:s.start + len(s.ids)] == -1).all()
        stream[s.start:s.start + len(s.ids)] = s.ids
    assert (stream >= 0).all()

    for conversation in paths.collect():
        earlier = []
        for key, turn in zip(conversation.path, conversation.turns):
            s = segments[key]
            seen = [t for a in s.attends for t in stream[a.start:a.end].tolist()]
            assert seen == earlier and s.position == len(earlier)
            assert all(a.end < b.start for a, b in zip(s.attends, s.attends[1:])), "neighbouring stretches are one"
            assert all(a.end <= s.start for a in s.attends)
            earlier += [t for part in chat.turn_parts(turn.role, turn.text) for t in own.encode_ordinary(part)]
            assert earlier[s.position:] == list(s.ids)
    assert len(segments) < len(TURNS)
