"""Classifier, near duplicates, tokenizers and main text against libraries, brute force and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from firmscope.llm import jobs, near_dedup
from firmscope.llm.main_text import BlockField, fit_block_field, labelled_pages
from firmscope.llm.piece_codec import PieceCodec, encode_texts
from tests.llm.conftest import by_id

sha = lambda t: hashlib.sha256(t.encode()).hexdigest()


def odd_strings(n: int) -> list[str]:
    r = random.Random(7)
    parts = [*"aeiotnsr  \n\t'.,-0123▁é", "   ", "the", " and", "<|endoftext|>", "\x1c", "\x85", " ", "日", "😀", "'ll", "<s>", "<0x0A>"]
    return ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(n)]


def test_tokens_equal_the_libraries(spark, corpus, passages):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    merges = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "a" * 50_000, passages(1, 20_000), *odd_strings(800)]
    docs = corpus(list(enumerate(texts)))
    coded, counted = by_id(jobs.piece_round_trip(spark, docs)), by_id(jobs.token_lengths(spark, docs))
    for i, t in enumerate(texts):
        ids = pieces.encode(t or "")
        assert tuple(coded[i]) == (i, len(ids), sha(",".join(map(str, ids))), sha(pieces.decode(ids))), repr(t)[:80]
        n = len(merges.encode(t or "", add_special_tokens=False).ids)
        assert tuple(counted[i]) == (i, len((t or "").encode()), n, n > 1024), repr(t)[:80]


def test_ids_of_many_texts_stay_with_their_rows(spark, passages):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [None, "", *(passages(i, i % 9) for i in range(700))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    out = by_id(encode_texts(docs, PieceCodec.load(file)))
    assert [out[i]["ids"] for i in range(len(texts))] == [library.encode(t or "") for t in texts]


def test_decoding_any_ids():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library, r = PieceCodec.load(file), sentencepiece.SentencePieceProcessor(model_file=file), random.Random(3)
    for _ in range(2_000):
        ids = [r.choice([r.randrange(32_000), r.randrange(3, 259), r.randrange(1, 6)]) for _ in range(r.randint(0, 8))]
        assert codec.decode(ids) == library.decode(ids)


def test_large_groups_compared_as_a_whole(spark, passages, monkeypatch, tmp_path):
    """A group that splitting does not help is compared in blocks: the search ends at once and finds the same classes."""
    r, texts = random.Random(4), []
    for family in range(2):
        base = passages(70 + family, 60).split()
        for _ in range(40):
            at = r.randrange(60)
            texts.append(" ".join(base[:at] + [f"edit{r.randrange(9)}"] + base[at + 1:]))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[0]), (0, texts[1])],
                                 "doc_id bigint, text string")
    monkeypatch.setattr(near_dedup, "_not_halved", lambda large, split: large.select("key").distinct())
    classes = {}
    for band in (8192, 17):
        monkeypatch.setattr(near_dedup, "DENSE_BAND", band)
        rows = near_dedup.near_duplicate_classes(docs, str(tmp_path / f"near{band}")).collect()
        assert len(rows) == len(texts) + 3
        assert sum(x["kept"] for x in rows) == len({x["class_id"] for x in rows})
        classes[band] = sorted((str(x["doc_id"]), x["class_id"], x["class_size"]) for x in rows)
    assert classes[17] == classes[8192]
    assert (tmp_path / "near17" / "links-1").exists() and not (tmp_path / "near17" / "links-2").exists()


def test_splits_that_leave_over_half_of_the_pairs(spark):
    large = spark.createDataFrame([(k, 10) for k in (1, 2, 3) for _ in range(10)], "key int, n int")
    parts = {1: [8], 2: [5, 5], 3: [4, 4, 4, 4]}  # 64, 50 and 64 of 100 pairs
    split = spark.createDataFrame([(g, n) for g, sizes in parts.items() for n in sizes for _ in range(n)], "`group` int, n int")
    assert {r["key"] for r in near_dedup._not_halved(large, split).collect()} == {1, 3}


@pytest.mark.parametrize("dense_band, block", [(8192, 512), (60, 16), (17, 16)])
def test_near_duplicates_equal_brute_force(spark, corpus, passages, monkeypatch, dense_band, block):
    """Large bands are compared in blocks, or first split; the classes are the same."""
    monkeypatch.setattr(near_dedup, "DENSE_BAND", dense_band)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = [None, "", " \n", "one two", "one  two", "one two three", passages(1, 3_000)]
    r = random.Random(2)
    for seed in range(12):
        base = passages(seed, 120).split()
        for edits in (0, 0, 1, 2, 3, 4, 8):
            words = list(base)
            for _ in range(edits):
                words[r.randrange(len(words))] = f"edit{r.random()}"
            texts.append(" ".join(words))
    base = passages(99, 200).split()
    texts += [" ".join(base[:k] + [f"own{k}"] + base[k:]) for k in range(60)]
    base = passages(98, 100).split()
    for _ in range(80):  # a family around the threshold, in which some texts have few links
        words = list(base)
        for k in r.sample(range(100), r.randint(1, 4)):
            words[k] = f"edit{r.randrange(3)}"
        texts.append(" ".join(words))
    bags = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else Counter([tuple(w)]))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = (bags[i] & bags[j]).total()
            if both / (bags[i].total() + bags[j].total() - both) >= 0.8 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    out = by_id(jobs.near_duplicates(spark, corpus(list(enumerate(texts)))))
    assert [out[i]["class_id"] for i in range(len(texts))] == root
    assert [out[i]["kept"] for i in range(len(texts))] == [i == c for i, c in enumerate(root)]


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(1)
    a = np.concatenate([np.tile(r.integers(0, 2**62, 300), 4), r.integers(0, 2**62, 50)])
    b = np.tile(a[:300], 3)
    words, sizes = np.concatenate([a, b]), np.array([len(a), len(b)])
    one, other = near_dedup.signatures(words, sizes, 4_000)
    assert (one == other).mean() == pytest.approx(near_dedup.overlap(*near_dedup.elements(words, sizes)), abs=0.03)


def test_quality_scores_on_held_out_labels(spark, corpus, passages):
    docs = [(i, passages(i, 40) if i % 4 else " ".join(w.upper() + "!!" for w in passages(i, 40).split())) for i in range(600)]
    docs += [(1_000, None), (1_001, "x" * 100_000)]
    out = by_id(jobs.quality_scores(spark, corpus(docs, labels=[(i, int(i % 4 > 0), 0) for i in range(600)])))
    assert all(0 <= r["score"] <= 1 for r in out.values()) and len(out) == len(docs)
    held = [i for i in range(600) if out[i]["held_out"]]
    assert sum(out[i]["predicted"] == int(i % 4 > 0) for i in held) >= 0.97 * len(held)


@pytest.fixture(scope="module")
def field() -> BlockField:
    return fit_block_field(list(labelled_pages()))


def test_main_text(field):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header><a href="/">Site</a></header>
      <nav><ul><li><a href="/a">A</a></li></ul></nav><article><h1>Title &amp; more</h1><p><b>One<br>two
      three.<p>Short.</p><div class="ad">Buy</div></article><section class="comments"><p>First!</p></section>
      <div class="cookie-notice">We use cookies</div><footer>&copy; me</footer></body></html>"""
    assert field.main_text(page) == "Title & more\nOne two three.\nShort."
    assert field.main_text("") == ""


@pytest.mark.parametrize("page, text", [
    *[(f"<html><head><title>T</title></head><body><article><h1>Top</h1><h{k}>Part</h{k}><p>One two three.</p></article></body></html>",
       "Top\nPart\nOne two three.") for k in range(2, 7)],
    ("<article><p>Only.</p></article>", "Only."),
    ("<html><body><article><h1>Top</h1><p>First.</p></article><footer>me</footer></body></html>", "Top\nFirst."),
    ("<article><p>Before.</p><svg/><p>After.</p><svg><text>no</text></svg><p>Last.</p></article>", "Before.\nAfter.\nLast."),
    ("<article><p title='a > b'>Quoted.</p><p>Next.</p><i title=\"open>word</i></article>", "Quoted.\nNext.\nword"),
    ("<article><p>Text.</p></article><footer", "Text."),
])
def test_no_article_text_is_lost(field, page, text):
    assert field.main_text(page) == text


@pytest.mark.parametrize("part", ["<svg ", "<a '", '<p "x', "<div>", "</x><b", "<!-- ", "<p>a</div>"])
def test_unclosed_markup_takes_linear_time(field, part):
    started = time.process_time()
    field.main_text("<article><p>Text.</p>" + part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - started < 20


def test_page_texts_of_odd_rows(spark, corpus):
    page = "<article><h3>Head</h3><p>One &amp; two</p></article>"
    long_page = "<article>" + "<p>word word</p>" * 20_000 + "</article>"
    rows = by_id(jobs.page_texts(spark, corpus(pages=[(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", page), (5, "v", long_page)])),
                 "page_id")
    assert [rows[k]["text"] for k in (1, 2, 3, 4)] == ["Head\nOne & two", "", "", "Head\nOne & two"]
    assert rows[5]["n_chars"] == 20_000 * 10 - 1


def test_blocks_of_held_out_pages(field):
    pairs = [(y, got) for page in labelled_pages(200, 77) for (_, y), got in zip(page, field.labels([f for f, _ in page]))]
    assert np.mean([y == got for y, got in pairs]) > 0.99


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.near_duplicates, jobs.piece_round_trip, jobs.token_lengths, jobs.page_texts])
def test_empty_tables(spark, corpus, job):
    assert job(spark, corpus()).count() == 0
