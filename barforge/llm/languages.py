"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by inverse document
frequency and normalised. Each language has a few centroids, found by
clustering texts in that language, since its texts can differ in style. A text
gets the language of the centroid with the highest cosine, and is rejected if
it is much farther from it than texts of its size in that language are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 13
UNKNOWN = "und"
#: At most so many texts of each language are used to find its centroids.
TEXTS_PER_LANGUAGE = 400
CENTROIDS = 4
#: A centroid with a smaller share of its language's texts comes from stray ones, and is left out.
LEAST_SHARE = 0.02
#: A text is accepted down to this part of the cosine that all but a few texts of its size reach.
SLACK, FEW = 0.4, 0.05
#: With fewer texts of a size near a centroid, those near any centroid of the language tell the bound.
ENOUGH = 20
#: Texts are of one size if their numbers of distinct n-grams have the same binary length.
SIZES = DIMENSIONS.bit_length() + 1
#: Bytes that separate words: everything in ASCII but letters.
_PLAIN = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint8)


def counts(text: str) -> np.ndarray:
    """How often each hashed run of 1 to 4 bytes occurs in the text's lower-case words."""
    letters = _PLAIN[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    letters = letters[np.r_[True, (letters[1:] != 32) | (letters[:-1] != 32)]].astype(np.uint32)
    total, run = np.zeros(DIMENSIONS), np.zeros(len(letters), dtype=np.uint32)
    for length in range(1, 5):
        run = (run[: len(letters) - length + 1] << np.uint32(8)) | letters[length - 1 :]
        slots = (run * np.uint32(2654435761) + np.uint32(length * 40503)) >> np.uint32(19)
        total += np.bincount(slots, minlength=DIMENSIONS)
    return total


@dataclass
class Centroids:
    languages: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    #: For each centroid and size of text, the cosine from which on a text is accepted.
    least: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is near enough to be accepted."""
        if not text or not any(map(str.isalpha, text)):  # fractions and circled digits are no letters
            return UNKNOWN, 0.0, False
        if not len(self.languages):
            return UNKNOWN, 0.0, True
        found = counts(text)
        cosines = self.vectors @ normal(found * self.weights)
        best = int(np.argmax(cosines))
        score = float(min(1.0, max(0.0, cosines[best])))
        return str(self.languages[best]), score, bool(score >= self.least[best, size(found)])


def size(found: np.ndarray) -> int:
    """Size of a text by its distinct n-grams: one that repeats itself says no more than a short one."""
    return int(np.count_nonzero(found)).bit_length()


def normal(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from texts far from each other."""
    centres = normal(vectors.mean(axis=0))[None, :]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(passes):
        home = np.argmax(vectors @ centres.T, axis=1)
        centres = normal(np.array([vectors[home == i].mean(axis=0) if (home == i).any() else c for i, c in enumerate(centres)]))
    return centres


def bounds(texts: list[str], unit: np.ndarray, centres: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each centroid of a language and size of text, the cosine from which on a text is accepted.

    Beginnings of the texts, each twice as long as the one before, show how near
    texts of every size lie. A text is compared with centroids made without it,
    as new texts are.
    """
    home = np.argmax(unit @ centres.T, axis=1)
    sums = np.array([unit[home == i].sum(axis=0) for i in range(len(centres))])
    near: list[tuple[int, int, float]] = []
    for text, own, at in zip(texts, unit, home, strict=True):
        others = centres.copy()
        others[at] = normal(sums[at] - own)
        for end in [8 << i for i in range(len(text).bit_length()) if 8 << i < len(text)] + [len(text)]:
            found = counts(text[:end])
            cosines = others @ normal(found * weights)
            near.append((int(np.argmax(cosines)), size(found), float(cosines.max())))
    centre, sizes, cosine = (np.array(column) for column in zip(*near, strict=True))
    least = np.zeros((len(centres), SIZES))
    for i, n in np.ndindex(least.shape):
        alike = sizes == n
        if (alike & (centre == i)).sum() >= ENOUGH:
            alike &= centre == i
        # Larger texts than any known one are at least as near as the largest.
        least[i, n] = SLACK * np.quantile(cosine[alike], FEW) if alike.any() else least[i, n - 1] if n else 0.0
    return least


def sample_texts(docs: DataFrame, text: str, label: str, limit: int) -> DataFrame:
    """At most ``limit`` distinct texts with letters per label, chosen by a hash of the text."""
    known = docs.select(F.col(label).alias("label"), F.col(text).alias("text")).dropna().where("text rlike '[\\\\p{L}]'")
    known = known.withColumn("order", F.xxhash64("text", F.lit(1)))
    share = known.groupBy("label").agg(F.approx_count_distinct("order").alias("texts"))
    below = F.lit(float(2**63)) * (F.lit(4.0 * limit) / F.col("texts") - 1)  # leaves about twice the limit
    few = known.join(F.broadcast(share), "label").where(F.col("order") < below).groupBy("label", "order")
    first = Window.partitionBy("label").orderBy("order")
    return few.agg(F.min("text").alias("text")).withColumn("n", F.row_number().over(first)).where(F.col("n") <= limit)


def fit(docs: DataFrame, text: str, language: str, limit: int = TEXTS_PER_LANGUAGE) -> Centroids:
    """Learn centroids from labelled texts.

    Uses at most ``limit`` texts of each language. They also tell how near a text
    of each size must be to be accepted. Without any labelled text there is
    nothing to be far from: all texts are ``und`` and accepted.
    """
    sample = sample_texts(docs, text, language, limit).select("label", "text").toPandas().sort_values(["label", "text"])
    if sample.empty:
        return Centroids(*[np.empty(0)] * 4)
    unit = np.empty((len(sample), DIMENSIONS), dtype=np.float32)  # weighted in place: the driver holds it once
    for i, value in enumerate(sample["text"]):
        unit[i] = counts(value)
    weights = np.log((1 + len(unit)) / (1 + np.count_nonzero(unit, axis=0))) + 0.1
    unit *= weights
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
    languages, vectors, least = [], [], []
    for name in sorted(set(sample["label"])):
        of_name = (sample["label"] == name).to_numpy()
        own = unit[of_name]
        centres = cluster(own, CENTROIDS)
        share = np.bincount(np.argmax(own @ centres.T, axis=1), minlength=len(centres)) / len(own)
        centres = centres[share >= LEAST_SHARE]
        languages += [name] * len(centres)
        vectors.append(centres)
        least.append(bounds(sample["text"][of_name].to_list(), own, centres, weights))
    return Centroids(np.array(languages), np.vstack(vectors), weights, np.vstack(least))


def language(text: str | Column, model: Centroids) -> Column:
    """Struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` for a text column.

    A text that is null or has no letter is ``und`` with score 0, and not accepted.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.nearest(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return of(text)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    docs = docs.withColumn("held_out", part == 2)
    model = fit(docs.where("not held_out"), "text", "lang")
    return docs.select("doc_id", "held_out", language("text", model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
