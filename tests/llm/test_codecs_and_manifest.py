"""Byte-level codec, fill-in-the-middle texts and the corpus manifest against the library and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmscope.llm import byte_codec, infill, jobs, manifest, units
from tests.llm.conftest import by_id

PARTS = ["a", "b", " ", "  ", "\n", " \n", "\t", "é", "中文", "'s", "'S", "1", "٣", "!", " ", "　", "\U0001f600", "𝒜", "<|endoftext|>",
         "\0", "aaaa", "the", "\x1c", "\x85", "<|end", "<P>", "<S", ">", "Word"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def odd_texts(n: int) -> list[str]:
    r = random.Random(4)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randrange(14))) for _ in range(n)]
    return texts + ["", "x" * 900, "ab" * 700 + " é" * 400, " " * 60, "word " * 3000, "aaa", "aaaa", "aaaaa", " end "]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers, folder = pytest.importorskip("tokenizers"), os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def test_byte_codec_equals_the_library(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_codec, "KNOWN_CHARS", 2000)  # units are forgotten several times
    monkeypatch.setattr(units, "CHARS_AT_ONCE", 3000)
    codec = byte_codec.ByteCodec.load(jobs.tokenizer_file("byte_bpe_50k.json"))
    texts = odd_texts(4000)
    found = [ids for group in units.text_groups(texts) for ids in units.ids_per_text(codec, group)]
    assert len(found) == len(texts)
    for text, ids in zip(texts, found):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == tokenizer.decode(expected, skip_special_tokens=False)
    for ids in ([255, 3], [50256, 220], [447, 239, 447]):  # bytes that form no character
        assert codec.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_codec_job_covers_odd_rows(spark, corpus, tokenizer):
    texts = [None, *odd_texts(40)]
    rows = by_id(jobs.byte_round_trip(spark, corpus(list(enumerate(texts)))))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert tuple(rows[k]) == (k, len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    codec = byte_codec.ByteCodec.load(jobs.tokenizer_file("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "id int, text string")
    back = byte_codec.decode_ids(byte_codec.encode_texts(docs, codec).drop("text"), codec)
    assert {r.id: r.text for r in back.collect()} == {1: "two words", 2: ""}


def test_rank_index_is_exact_for_uneven_tokens():
    r = np.random.default_rng(3)
    for sizes in ([], [1], r.integers(1, 4000, 3000), np.r_[np.ones(5000), [100_000], np.ones(50)], r.integers(1, 9, 20_000)):
        ends = np.cumsum(np.asarray(sizes, np.int64))
        index = infill.RankIndex.fit(ends)
        assert index.residual.dtype == np.int8
        assert index.locate(np.arange(len(ends) + 1)).tolist() == [0, *ends.tolist()]
    assert len(infill.RankIndex.fit(np.arange(1, 9000) * 6).first) == 1


def test_infilled_texts_equal_plain_python(spark, corpus):
    texts = [None, *odd_texts(150), "one <M> two"]
    rows = by_id(jobs.infilled_texts(spark, corpus(list(enumerate(texts)))))
    forms = set()
    for k, text in enumerate(texts):
        text = text or ""
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = [int(sha(f"42:{k}")[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert tuple(rows[k]) == (k, len(tokens), form, *lengths, sha(output), sha(text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def grown(nodes: list[str]):
    """The root of the nodes and every node's siblings, level by level, in plain Python."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, at):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            path.append(("".join(run[:p % 8]), "".join(run[p % 8 + 1:])))
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [p // 8 for p in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 8, "ß": 1}, {"z": 700, "en": 513, None: 3, "é": 64}])
def test_manifest_equals_plain_python(spark, tmp_path, sizes):
    docs = [(i * 7, None if i % 11 == 0 else f"Text {i % 40} É", lang, "s" if i % 5 else None, i)
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = by_id(jobs.tamper_check(spark, str(tmp_path)))

    def leaf(doc, text):
        values = (doc[0], doc[3], doc[2], doc[4], text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: [d for d in docs if d[2] == lang] for lang in langs}
    trees = {lang: grown([leaf(d, d[1]) for d in own[lang]]) for lang in langs}
    root, upper = grown([trees[lang][0] for lang in langs])
    for lang, above in zip(langs, upper):
        for doc, path in zip(own[lang], trees[lang][1]):
            tampered = zlib.crc32(str(doc[0]).encode()) % 3 == 0 and doc[1] is not None
            fold = leaf(doc, doc[1].replace("T", "t") if tampered else doc[1])
            for before, after in path + above:
                fold = sha(before + fold + after)
            siblings = "".join(b + a for b, a in path + above)
            assert tuple(rows[doc[0]]) == (doc[0], leaf(doc, doc[1]), trees[lang][0], root, sha(siblings), fold, fold == root)
            assert (fold == root) != tampered


def test_manifest_of_repeated_rows_and_of_none(spark, corpus, tmp_path):
    rows = spark.createDataFrame([(1, "x")] * 20 + [(None, None)], "k int, g string")
    leaves = rows.select(manifest.digest(F.col("k"), F.col("g")).alias("node"), F.struct("k", "g").alias("item"))
    found, root = manifest.build_manifest(leaves, str(tmp_path / "m"), "g", ["k"])
    assert found.count() == 21
    assert found.where(manifest.folded(F.col("node"), F.col("proof")) != root).isEmpty()
    assert jobs.tamper_check(spark, corpus()).isEmpty()


def test_units_in_frequent_use_stay_known():
    asked = []

    def encode(new):
        asked.extend(new)
        return np.array([len(u) for u in new], np.int32), np.ones(len(new), np.int64)

    known = units.UnitIds(encode, 400, {"<end>": 7})
    for k in range(200):
        ids, ends = known.of_texts([["often", "word", f"rare{k}"], ["often", "<end>"]])
        assert (ids.tolist(), ends.tolist()) == ([5, 4, len(f"rare{k}"), 5, 7], [3, 5])
        assert known.chars < 420
    assert asked.count("often") == asked.count("word") == 1
