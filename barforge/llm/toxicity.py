"""Toxicity categories of documents by a chain of linear classifiers.

The categories are predicted one after another. Each has a logistic model over
the words of a text, and over the probabilities of the categories before it. In
training those probabilities come from models that did not see the document
(out of fold), so later models learn how far earlier predictions can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain as chained

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.tables import staged, text_or_empty

#: At most about so many labelled documents are used to fit the models.
LABELLED = 20_000
#: So many words that tell most about each category are looked at, if chance can't explain them.
WORDS = 400
SURPRISE = 15.0  # chi-squared; about one word in ten thousand reaches it by chance
FOLDS = 5
THRESHOLD = 0.5
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def logistic(
    features: list[np.ndarray],
    target: np.ndarray,
    rows: np.ndarray,
    start_from: np.ndarray | None = None,
    penalty: float = 0.3,
    passes: int = 25,
) -> np.ndarray:
    """Weights of a ridge logistic regression; the last one is the constant (Newton's method).

    ``features`` are matrices side by side, of which the numbered ``rows`` are
    used, a block at a time. A category without any example is never predicted.
    """
    width = sum(f.shape[1] for f in features) + 1
    weights = np.zeros(width) if start_from is None else start_from.copy()
    if not target[rows].any():
        return np.r_[np.zeros(width - 1), -30.0]
    ridge = np.diag([*[penalty] * (width - 1), 1e-3])
    for _ in range(passes):
        curve, slope = ridge.copy(), -ridge @ weights
        for start in range(0, len(rows), 2_000):
            at = rows[start : start + 2_000]
            x = np.column_stack([*[f[at] for f in features], np.ones(len(at))]).astype(np.float32)
            p = probability(x[:, :-1], weights).astype(np.float32)
            curve += (x.T * (p * (1 - p))) @ x
            slope += x.T @ (target[at] - p)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-2:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class Chain:
    categories: list[str]
    words: dict[str, int]
    weights: list[np.ndarray]

    def present(self, texts) -> np.ndarray:
        found = np.zeros((len(texts), len(self.words)))
        for i, text in enumerate(texts):
            found[i, [self.words[w] for w in words(text) & self.words.keys()]] = 1
        return found

    def predict(self, texts) -> np.ndarray:
        """Probability of each category, in order, for each text."""
        features, count = self.present(texts), len(self.words)
        for weights in self.weights:
            features = np.column_stack([features, probability(features, weights)])
        return features[:, count:]


def word_counts(labelled: DataFrame, categories: list[str]) -> DataFrame:
    """In how many texts each word occurs, ``n``, for each combination of categories and part of the texts.

    A task holds the words of a few hundred texts at a time, however many its batches have.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500).to_pandas()
                for marks, texts in rows.groupby(categories)["text"]:
                    found = Counter(chained.from_iterable(map(words, texts)))
                    same = [pa.array([int(mark)] * len(found), pa.int32()) for mark in marks]
                    yield pa.record_batch([*same, pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names)

    names = [*categories, "word", "n"]
    columns = ", ".join([*[f"`{c}` int" for c in categories], "word string", "n long"])
    return labelled.select(*categories, "text").mapInArrow(count, columns)


def telling_words(labelled: DataFrame, categories: list[str], limit: int = WORDS) -> list[str]:
    """For each category the words whose presence goes with it most surely, by a chi-squared test."""
    sums = [F.sum(c).cast("double").alias(c) for c in categories]
    totals = labelled.agg(F.count("*").alias("n"), *sums).first()
    marked = [F.sum(F.col(c) * F.col("n")).cast("double").alias(c) for c in categories]
    found = word_counts(labelled, categories).groupBy("word").agg(F.sum("n").alias("n"), *marked).where("n >= 5")
    best: set[str] = set()
    for c in categories:
        share = (totals[c] or 0.0) / max(totals["n"], 1)
        expected = F.col("n") * share
        surprise = (F.col(c) - expected) ** 2 / (expected * (1 - share) + 1)
        telling = found.where(surprise >= SURPRISE).orderBy(surprise.desc(), "word")
        best |= {r["word"] for r in telling.limit(limit).collect()}
    return sorted(best)


def fit(labelled: DataFrame, categories: list[str], limit: int = LABELLED) -> Chain:
    """Learn the chain from rows with ``text`` and a 0/1 column for each category.

    Uses at most about ``limit`` rows, chosen by a hash of the text. Rows with a
    null label are left out. Categories come in the order of the chain.
    """
    known = labelled.select(text_or_empty("text").alias("text"), *[F.col(c).cast("int") for c in categories]).dropna()
    share = min(1.0, limit / max(known.count(), 1))
    chosen = F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = staged(known.where(chosen).distinct(), "labelled")
    chain = Chain(categories, {w: i for i, w in enumerate(telling_words(sample, categories))}, [])

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(chain.words[w] for w in words(t) & chain.words.keys()))

    rows = sample.select(present("text").alias("words"), F.xxhash64("text").alias("fold"), *categories).toPandas()
    rows = rows.sort_values("fold")
    found = np.zeros((len(rows), len(chain.words)), dtype=np.uint8)
    for i, at in enumerate(rows["words"]):
        found[i, at] = 1
    features, every = [found], np.arange(len(rows))
    fold = (rows["fold"] % FOLDS).to_numpy()
    for category in categories:
        target = rows[category].to_numpy(dtype=float)
        chain.weights.append(logistic(features, target, every))
        unseen = np.zeros((len(rows), 1))
        for k in range(FOLDS):
            weights, out = logistic(features, target, every[fold != k], chain.weights[-1]), every[fold == k]
            unseen[out, 0] = probability(np.column_stack([f[out] for f in features]), weights)
        features = [*features, unseen]
    return chain


def toxicity(text: str | Column, chain: Chain) -> Column:
    """Struct with the probability of each category for a text column; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def of(texts: pd.Series) -> pd.DataFrame:
        parts = [chain.predict(texts.iloc[i : i + 500].tolist()) for i in range(0, len(texts), 500)]
        return pd.DataFrame(np.vstack(parts) if parts else np.empty((0, len(chain.categories))), columns=chain.categories)

    return of(text)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with the categories in the order of the chain: ``low_quality``, then ``toxic``.

    At most about ``LABELLED`` labels are drawn first, by a hash of the id, so
    that they can be sent to the texts and no text is shuffled.
    """
    share = min(1.0, LABELLED / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    marks = drawn.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "low_quality", "toxic")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ``doc_id, low_quality, toxic, is_toxic``: probabilities and the decision for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chain = fit(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), ["low_quality", "toxic"])
    scored = docs.select("doc_id", toxicity("text", chain).alias("scores"))
    return scored.select("doc_id", "scores.*", (F.col("scores.toxic") >= THRESHOLD).alias("is_toxic"))
