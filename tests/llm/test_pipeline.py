"""All stages of the corpus pipeline on a small corpus made up for the test, with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_all_stages_run_and_take_effect(spark, corpus, passages):
    good = [(i, passages(i, 120), "ab"[i % 2]) for i in range(60)]
    bad = [(i, "### $$$ " * 60 + passages(i, 5), "a") for i in range(100, 140)]
    copies = [(200, good[0][1], "a"), (201, good[0][1], "b"), (202, good[1][1] + " end", "b"), (203, None, None), (204, "", "a")]
    labels = [(i, 1, 0) for i, *_ in good] + [(i, 0, 0) for i, *_ in bad]
    folder = corpus(good + bad + copies, labels=labels)
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in rows}
    assert not ids & {i for i, *_ in bad}
    assert len(ids & {0, 200, 201}) <= 1 and len(ids & {1, 202}) <= 1
    assert len(ids) > 40
    assert all(r["n_tokens"] == len(r["ids"]) for r in rows)
