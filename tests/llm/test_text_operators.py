"""Operators against plain Python versions, on small rows made up here with odd ones among them."""

import base64
import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from formline.llm import bpe, chat, decontamination, html_text, jaccard_join, pii, quality, sharding, warc
from formline.llm.shingles import alike, shingle_set

WORDS = [f"w{k}" for k in range(60)]
BASE = " ".join(WORDS)
# Made-up texts: copies, near copies, empty and null ones, personal data that belongs to nobody.
TEXTS = [BASE, BASE, BASE.replace("w30", "x"), BASE.upper(), BASE + "\n" + BASE, "", None, "one two", "One  two", "a " * 40,
         "mail a.b@c.de, host 10.0.0.1 or 1.2.3.256, card 4111 1111 1111 1111, call +1 (319) 555-5132 é now.",
         "é😀 x@y.zz\tthe end " + " ".join(WORDS[5:40]), "&&& ### " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", "s", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_shards_hold_near_equal_bytes_and_gapless_places(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('é', cast(id % 50 as int)) as text")
    placed = sharding.shard_documents(rows, f"{tmp_path}/map", shards=4).collect()
    load = Counter()
    for r in placed:
        load[r.shard] += r.size
    assert sum(load.values()) == sum(2 * (k % 50) + 1 for k in range(3000))
    assert max(load.values()) - min(load.values()) < 200
    for s in range(4):
        assert sorted(r.place for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))


def test_rebalancing_moves_slots_to_the_new_shard_only_where_needed(spark, tmp_path):
    sizes = spark.range(64).selectExpr("cast(id as int) slot", "1L n_rows", "10L n_bytes")
    sharding.save_map(sharding.assign_slots(sizes, 4), f"{tmp_path}/map")
    old = sharding.load_map(spark, f"{tmp_path}/map")
    sharding.save_map(sharding.assign_slots(sizes, 5, old), f"{tmp_path}/map")
    before = {r.slot: r.shard for r in sharding.load_map(spark, f"{tmp_path}/map", 1).collect()}
    after = {r.slot: r.shard for r in sharding.load_map(spark, f"{tmp_path}/map").collect()}
    assert set(before) == set(after) == set(range(64))
    assert max(Counter(after.values()).values()) <= 13
    assert sum(before[s] != after[s] for s in after) <= 17


def test_sharding_again_rebalances_the_stored_map(spark, tmp_path):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    before = {r.doc_id: r.shard for r in sharding.shard_documents(rows, f"{tmp_path}/map", shards=4).collect()}
    more = rows.union(spark.range(3000, 3300).selectExpr("id", "repeat('y', 40)"))
    after = sharding.shard_documents(more, f"{tmp_path}/map", shards=4).collect()
    assert sorted(r.doc_id for r in after) == list(range(3300))
    assert sum(before.get(r.doc_id, r.shard) != r.shard for r in after) < 600
    assert {r.version for r in sharding.load_map(spark, f"{tmp_path}/map").collect()} == {2}


def test_text_counts_match_plain_python(docs):
    for r in quality.text_counts(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def prose(first, lines):
    """Lines of twelve words each, none of which is said twice."""
    return [" ".join(f"word{k}" for k in range(first + 12 * i, first + 12 * i + 12)) for i in range(lines)]


def test_quality_rules_judge_repeated_lines_by_their_share(spark):
    texts = ["\n".join(prose(1000 * i, 20)) for i in range(40)]
    long = "\n- - -\n".join("\n".join(prose(100_000 + 1000 * i, 20)) for i in range(30))
    short = "\n".join(prose(200_000, 12) + ["read on"] * 12)
    frame = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*texts, long, short])], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge(frame).collect() if not r.kept} == {41}


def test_quality_rules_reject_texts_that_say_each_word_again_and_again(spark):
    texts = ["\n".join(prose(1000 * i, 20)) for i in range(40)]
    texts.append(" ".join(f"{w} " * 8 for w in prose(200_000, 2)[0].split()))
    frame = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {(r.doc_id, r.base_failed) for r in quality.judge(frame).collect() if not r.kept} == {(40, False)}


def test_inverse_of_the_covariance_matrix(spark):
    half = np.random.default_rng(1).normal(size=(4, 4))
    matrix, names = half @ half.T + np.eye(4), quality.FEATURES
    cells = {f"v_{x}_{y}": float(matrix[i, j]) for i, x in enumerate(names) for j, y in enumerate(names) if x <= y}
    row = spark.createDataFrame([cells | {f"mean_{f}": 0.0 for f in names} | {f"{g}_key": "" for g in quality.GROUP}])
    found = quality.inverted(row).first()
    assert np.allclose([[found[f"i_{min(x, y)}_{max(x, y)}"] for y in names] for x in names], np.linalg.inv(matrix))


def test_leaks_match_all_windows(spark, docs):
    items = [(1, " ".join(WORDS[10:25])), (2, "ONE two"), (3, None), (4, "..."), (5, "never seen")]
    wanted = {}
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    for i, t in enumerate(TEXTS):
        words, hit, found = split(t), set(), set()
        for item, text in items:
            own = split(text)
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words) - n + 1):
                if n and tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        wanted[i] = (len(words), len(hit), sorted(found))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == wanted


def test_similar_documents_match_all_pairs(docs):
    sets = [shingle_set(t, 4) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a, b in combinations(group[:], 2):
        if len(sets[a]) and len(sets[b]) and alike(sets[a], sets[b], 85):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.join_similar(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(docs):
    spans = {r.doc_id: {(x.kind, TEXTS[r.doc_id][x.start:x.end]) for x in r.base} for r in pii.find_spans(docs).collect()}
    assert spans[10] == {("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (319) 555-5132")}
    assert spans[11] == {("email", "x@y.zz")} and not spans[6]
    masked = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert masked[11].startswith("é😀 [EMAIL]\tthe end") and masked[6] is None and masked[0] == BASE


def test_numbers_are_found_by_the_labels_of_known_ones(spark):
    # Made-up numbers that belong to nobody.
    texts = [f"Phone: +1 319 555 51{k}" for k in range(10, 20)] + [f"account 4111 1111 1111 1111, account 5500 0000 0000 0004, account 3400 0000 0000 009, {k}" for k in range(3)]
    texts += ["Phone: (319) 555-5199 or so", "account 1234567890", "order 1234567890 of 2026-01-02", "Phone: 2026-01-02"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.redact(frame).collect()}
    assert [masked[k] for k in range(13, 17)] == ["Phone: [PHONE] or so", "account [CARD]", texts[15], texts[16]]


@pytest.mark.parametrize("chunk, overlap", [(1 << 20, 1 << 12), (50, 20)])
def test_tokens_equal_those_of_whole_texts(docs, ranks, chunk, overlap, monkeypatch):
    monkeypatch.setattr(bpe.cut_long_texts, "__defaults__", (chunk, overlap))
    own = bpe.encoding(ranks)
    for r in bpe.token_digests(docs, ranks).collect():
        ids = own.encode_ordinary(TEXTS[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    decoded = {r.doc_id: bytes(r.data).decode() for r in bpe.decode_texts(bpe.encode_texts(docs, ranks), ranks).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}


def test_archive_returns_every_record(spark, tmp_path):
    pages = [(1, "http://a.example", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = {r.page_id: r for r in warc.archived_pages(spark, f"{tmp_path}/a").collect()}
    assert [(got[k].record_type, got[k].refers_to) for k in (1, 2, 3, 4)] == [
        ("revisit", 2), ("response", None), ("revisit", 4), ("response", None)]
    assert got[1].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 2
    assert {r.page_id: r.html for r in warc.original_pages(spark, f"{tmp_path}/a").collect()} == {k: html for k, _, html in pages}


def test_main_text_leaves_out_page_furniture():
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div><article><h1>News</h1>"
            "<p>First &amp; <b>bold</b>\n text.<p>Second.</p></article><div id='comments'><p>Nice!</p></div><footer>&copy;</footer>")
    assert html_text.main_text(page) == "News\n\nFirst & bold text.\n\nSecond."
    assert html_text.main_text(None) == ""


def test_conversations_come_back_and_share_first_turns(spark, ranks):
    # Made-up turns; some say control strings.
    turns = [(1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "\\ <|turn|>x"), (2, 0, "user", "hi <|end|>\n"), (2, 1, "assistant", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    paths = chat.conversation_paths(frame)
    segments = chat.build_segments(paths, ranks)
    assert segments.count() == 3
    got = {r.conv_id: r for r in chat.read_conversations(paths, segments, ranks).collect()}
    said = "user\nhi <|end|>\n\nassistant\n\\ <|turn|>x\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(b"\\ <|turn|>x").hexdigest() and got[2].loss_chars == 0


def test_main_text_keeps_linked_paragraphs_and_both_sides_of_an_advert():
    # Made-up page: an advert of many lines in the middle of the article.
    advert = "<div class='ad'>" + "".join(f"<p>Buy {i}</p>" for i in range(12)) + "</div>"
    page = (f"<nav><a href='/'>Home</a></nav><article><h1><a href='/1'>A title</a></h1><p>First part of it.</p>{advert}"
            "<p><a href='/2'>A linked paragraph.</a></p><p>Last part.</p></article><footer>Imprint</footer>")
    assert html_text.main_text(page) == "A title\n\nFirst part of it.\n\nA linked paragraph.\n\nLast part."


def test_main_text_of_a_page_whose_wrapper_only_mentions_a_sidebar():
    page = "<div class='content has-sidebar'><article><p>All of it.</p></article><div class='left-sidebar'><p>Other news.</p></div></div>"
    assert html_text.main_text(page) == "All of it."


@pytest.mark.parametrize("between", ["<div class='ad'>" + "<p>Buy it.</p>" * 9 + "</div>", "<ul>" + "<li><a href='/'>Link</a></li>" * 9 + "</ul>"])
def test_main_text_without_an_article_element_is_whole(between):
    links = "<ul>" + "<li><a href='/'>Page</a></li>" * 9 + "</ul>"
    page = (f"{links}<div><h1><a href='/1'>A title</a></h1><p>The first part.</p><p><a href='/2'>A linked paragraph.</a></p><p>More.</p>{between}"
            f"<p>The last part.</p></div>{links}<p>&copy; Example</p>")
    assert html_text.main_text(page) == "A title\n\nThe first part.\n\nA linked paragraph.\n\nMore.\n\nThe last part."


def test_main_text_leaves_out_headers_and_notices_that_are_plain_blocks():
    # Made-up page: what frames the article is neither an element nor a class of page furniture.
    page = ("<div class='header'><p>Daily news for all.</p></div><article><h1>A title</h1><p>All of the text stands here, and it is long.</p></article>"
            "<div><p>Legal notice.</p></div><div class='last'>Privacy</div>")
    assert html_text.main_text(page) == "A title\n\nAll of the text stands here, and it is long."
    assert html_text.main_text("<article><p>Teaser.</p></article><div><p>The text itself is outside the only article element.</p></div>").endswith("element.")
