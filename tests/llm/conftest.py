"""Small corpora that the tests build themselves, with odd rows among them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, row int, digest string"
PAGES = "page_id bigint, url string, html string, id int, digest string"
LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def corpus(spark, tmp_path):
    """A function that writes the tables of a corpus and returns their folder.

    Documents are ``(doc_id, text)`` or ``(doc_id, text, source)``. Every table has extra columns whose names an
    operator could also use for its own.
    """
    def build(docs=(), pages=(), labels=()):
        rows = [(d[0], d[1], None, d[2] if len(d) > 2 else "s", None, "x", 1, None) for d in docs]
        folder = str(tmp_path)
        spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(*p, 7, "x") for p in pages], PAGES).write.parquet(f"{folder}/pages.parquet")
        spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
        return folder
    return build


@pytest.fixture
def passages():
    """Invented prose: ``passages(seed, n)`` gives n words that no other seed is likely to give in this order."""
    import random

    def make(seed: int, n: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice("bdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4)))
                        for _ in range(n))
    return make


def by_id(df, key="doc_id"):
    """Rows of a result by id; fails if an id occurs twice."""
    rows = df.select(F.struct("*").alias("r")).collect()
    out = {r["r"][key]: r["r"] for r in rows}
    assert len(out) == len(rows)
    return out
