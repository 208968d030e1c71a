"""A text quality classifier: a factorisation machine over hashed words, structure statistics and text measures.

A factorisation machine adds to a linear model the interactions of all pairs of features, with low-rank weights. By the
identity ``sum of pairs = (square of the sum - sum of squares) / 2`` a text is scored in time linear in its features.
Features and scores are built-in expressions and MLlib transformers, so training and scoring are plain Spark jobs.

Learning uses at most ``MAX_TRAINING_ROWS`` labelled documents, drawn by a hash of their ids; every text is scored.

Defined results: a null text is scored as the empty text. With no labels, or labels of one kind only, every text gets
the smoothed share of good labels as its score. A document with several labels is good only if all of them say so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.common import chars_among, only_chars, text_of, words_of
from firmscope.llm.quality_rules import CAPITALS

SYMBOLS, MARKS, DIGITS, STOPS = "#*$%&|<>{}[]=_~^", "!?", "0123456789", ".,;:"
WORD_SLOTS = 1 << 12
FACTORS = 4
ITERATIONS = 60
STEP = 0.05
MAX_TRAINING_ROWS = 20_000
SEED = 17


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.when(whole > 0, whole), F.lit(0.0))


def with_features(docs: DataFrame, text_col: str = "text", slots: int = WORD_SLOTS) -> DataFrame:
    """Add ``features``: shares that describe a text's structure, its measures, and its words hashed into slots."""
    text, words, signs = F.col("fm_text"), F.col("fm_terms"), F.col("fm_signs")
    # Words are hashed to numbers first: the vector stage then handles no strings.
    terms = F.transform(words_of(F.lower("fm_text")), lambda w: F.xxhash64(w))
    held = docs.withColumn("fm_text", text_of(text_col)).withColumn("fm_terms", terms).withColumn(
        "fm_signs", only_chars(text, SYMBOLS + CAPITALS + MARKS + DIGITS + STOPS))
    chars, n = F.length(text), F.size(words)
    lines = F.size(F.split(text, "\n"))
    measures = {
        "symbols": 4 * _share(chars_among(signs, SYMBOLS), chars),
        "capitals": _share(chars_among(signs, CAPITALS), chars),
        "exclamations": _share(chars_among(signs, MARKS), n),
        "digits": _share(chars_among(signs, DIGITS), chars),
        "stops": _share(chars_among(signs, STOPS), n),
        "repeated": 1 - _share(F.size(F.array_distinct(words)), n),
        "word_length": _share(chars, n) / 20,
        "words": F.log1p(n) / 10,
        "line_length": F.log1p(_share(n, lines)) / 10,
    }
    held = held.withColumns({f"fm_{k}": F.least(F.lit(4.0), v.cast("double")) for k, v in measures.items()})
    hashed = HashingTF(inputCol="fm_terms", outputCol="fm_counts", numFeatures=slots).transform(held)
    scaled = Normalizer(inputCol="fm_counts", outputCol="fm_hashed").transform(hashed)
    joined = VectorAssembler(inputCols=[*[f"fm_{k}" for k in measures], "fm_hashed"], outputCol="features")
    return joined.transform(scaled).select(*[F.col(f"`{c}`") for c in docs.columns if c != "features"], "features")


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine, or only the share of good labels where there was nothing to tell apart."""

    prior: float
    machine: FMClassificationModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add the probability that a text is good."""
        if self.machine is None:
            return docs.withColumn(score_col, F.lit(self.prior))
        row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_of(text_col).alias("body"))
        scored = self.machine.transform(with_features(row, "body"))
        return scored.select("row.*", vector_to_array("probability")[1].alias(score_col))


def fit_quality_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on rows of ``id``, ``text`` and a boolean ``good``."""
    n, good = labelled.agg(F.count("good"), F.count_if("good")).first()
    prior = (good + 1) / (n + 2)
    if good in (0, n):
        return QualityModel(prior)
    if n > max_rows:
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "id"), 11) / F.lit(float(1 << 53))
        labelled = labelled.where(draw < 0.97 * max_rows / n)
    rows = with_features(labelled.select("text", F.col("good").cast("double").alias("label"))).select("features", "label")
    machine = FMClassifier(factorSize=FACTORS, maxIter=ITERATIONS, stepSize=STEP, seed=SEED, regParam=1e-5)
    return QualityModel(prior, machine.fit(rows))


def held_out(id_col: str | Column) -> Column:
    """A fixed third of the documents that models must not learn from; a row without an id is not among them."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string")) % 3 == 1, F.lit(False))
