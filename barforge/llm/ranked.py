"""Exact ranked word search of many queries at once, with two trees.

A document's score for a query adds, over the query's terms, the term's weight
times its impact, which grows with its frequency and falls with the document's
length. One tree holds the queries, one the documents; a node of either knows
the greatest value that each term has below it. The product of two nodes is thus
at least the score of any pair below them. Where it is under the weakest k-th
score of the node's queries, the whole batch of pairs is passed over.

Spark reads the texts once for each block of queries and keeps, of each
document, only its length and the queries' terms in it. Each task searches its
documents in chunks, keeping the best so far from chunk to chunk.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.tables import staged

#: About so many query terms, repeats included, make one block; its vocabulary is sent to all tasks.
BLOCK_TERMS = 50_000
#: A chunk of documents has at most so many cells, documents times terms.
CELLS = 1 << 24
#: Documents whose scores set the first bounds.
FIRST_LOOK = 20_000
#: Children of a document node.
FAN = 8
#: Stands for a missing document number, which comes first among equal scores.
_NO_ID = np.iinfo(np.int64).min

# In UTF-8 all bytes of characters beyond ASCII are above 127, so terms can be cut out of bytes.
_SPACED = bytes(b + 32 * (65 <= b <= 90) if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are made small."""
    return (text or b"").translate(_SPACED).split(b" ") if text else []


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column(1).cast(pa.binary()).to_pylist()


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct rows ``key, term``; texts that share a key count as one query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({*terms(value)} - {b""}) for value in _texts(batch)]
            at = np.repeat(np.arange(len(found)), [len(f) for f in found])
            flat = pa.array([term for f in found for term in f], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), flat], names=[key, "term"])

    kind = queries.schema[key].dataType.simpleString()
    return queries.select(key, text).mapInArrow(split, f"`{key}` {kind}, term binary").distinct()


def term_counts(docs: DataFrame, key: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number, its ``n`` terms with repeats, and how often it has those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = vocabulary.get, len(vocabulary) + 1
        for batch in batches:
            lengths, known, sizes = [], [], []
            for value in _texts(batch):
                words = terms(value)
                lengths.append(len(words) - words.count(b""))
                found = [n for n in map(number, words) if n is not None]
                known.append(np.array(found, dtype=np.int64))
                sizes.append(len(found))
            flat = np.concatenate(known) if known else np.zeros(0, np.int64)
            cells, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * size + flat, return_counts=True)
            offsets = pa.array(np.searchsorted(cells, np.arange(len(sizes) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (cells % size, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(lengths, pa.int64()), *lists], names=["doc", "n", "terms", "times"]
            )

    return docs.select(key, text).mapInArrow(count, "doc long, n long, terms array<int>, times array<int>")


def _containing(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary stands."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        present = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array(total[present])], names=["term", "docs"])

    found = np.zeros(size, dtype=np.int64)
    for row in counts.select("terms").mapInArrow(add, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        found[row["term"]] = row["docs"]
    return found


class QueryTree:
    """Queries of a block, halved again and again; a node holds the terms of all queries below it."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray):
        self.queries, self.weights = queries, weights
        # Queries with like words come to lie side by side: by their most frequent, then next, ... terms.
        order = sorted(range(len(queries)), key=lambda q: sorted(queries[q], key=lambda t: (weights[t], t)))
        self.root = self._node(order)

    def _node(self, members: list[int]) -> tuple:
        """A node: its queries, its terms as a column, their weights, and its two halves."""
        held = np.unique(np.concatenate([self.queries[q] for q in members]))
        half = len(members) // 2
        parts = (self._node(members[:half]), self._node(members[half:])) if half else ()
        return np.array(members), held[:, None], self.weights[held].astype(np.float64), parts


class DocumentTree:
    """A chunk of documents, grouped by likeness, with the greatest impact of every term at each node."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, sketch: np.ndarray):
        order = np.arange(len(ids))
        runs = [(0, len(ids))]
        while runs:  # split at the median of whatever varies most
            low, high = runs.pop()
            if high - low > FAN:
                part = order[low:high]
                varied = sketch[part, np.argmax(np.ptp(sketch[part], axis=0))]
                middle = (high - low) // 2
                order[low:high] = part[np.argpartition(varied, middle)]
                runs += [(low, low + middle), (low + middle, high)]
        self.ids = ids[order]
        self.levels = [np.ascontiguousarray(impacts[order].T)]
        while (width := self.levels[-1].shape[1]) > 1:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, width, FAN), axis=1))


class Best:
    """The k best documents of each query so far, and the k-th score that others have to reach."""

    def __init__(self, weakest: np.ndarray, k: int):
        self.weakest, self.k = weakest.copy(), k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weakest)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[query][0], ids]), np.concatenate([self.found[query][1], scores])
        first = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = ids[first], scores[first]
        if len(first) == self.k:
            self.weakest[query] = max(self.weakest[query], scores[first[-1]])


def compare(node: tuple, documents: DocumentTree, level: int, places: np.ndarray, best: Best) -> None:
    """Score all pairs below a query node and document nodes, but for batches that cannot matter."""
    members, held, weights, halves = node
    # Whole numbers below 2**53 are exact here, so on single pairs the bound is the score.
    bounds = weights @ documents.levels[level][held, places]
    near = bounds >= best.weakest[members].min()
    places, bounds = places[near], bounds[near]
    if not len(places):
        return
    if not level and not halves:
        best.add(members[0], documents.ids[places], bounds.astype(np.int64))
        return
    if level:
        level -= 1
        places = (places[:, None] * FAN + np.arange(FAN)).ravel()
        places = places[places < documents.levels[level].shape[1]]
    for half in halves or (node,):
        compare(half, documents, level, places, best)


def _search(counts: DataFrame, tree: QueryTree, weakest: np.ndarray, total: int, length: int, k: int) -> DataFrame:
    """Rows ``query, doc, score``: the best k of each task's documents that reach the weakest score."""
    size = len(tree.weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(weakest, k)
        sketch_of = np.random.default_rng(0).integers(0, 32, size)
        for whole in batches:
            step = max(FAN, CELLS // size)
            for batch in (whole.slice(start, step) for start in range(0, whole.num_rows, step)):
                ids, n = batch.column(0).fill_null(_NO_ID).to_numpy(), batch.column(1).to_pylist()
                held, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                sizes = np.diff(batch.column(2).offsets.to_numpy())
                penalty = np.array([8 * (10 + 90 * each * total // length) for each in n], dtype=np.int64)
                row = np.repeat(np.arange(len(ids)), sizes)
                impact = 1_000_000_000 * times // (1000 * times + penalty[row])  # below a million: exact in 32 bits
                impacts = np.zeros((len(ids), size), dtype=np.float32)
                impacts[row, held] = impact
                cells = np.bincount(row * 32 + sketch_of[held], impact * tree.weights[held], minlength=32 * len(ids))
                documents = DocumentTree(ids, impacts, cells.reshape(-1, 32))
                compare(tree.root, documents, len(documents.levels) - 1, np.array([0]), best)
        rows = [np.repeat(np.arange(len(weakest)), [len(f[0]) for f in best.found])]
        rows += [np.concatenate([f[i] for f in best.found]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], names=["query", "doc", "score"])

    return counts.mapInArrow(search, "query long, doc long, score long")


def rank_documents(
    docs: DataFrame, key: str, text: str, queries: DataFrame, query_key: str, query_text: str, k: int = 10
) -> DataFrame:
    """The ``k`` best documents of each query with a score above 0: ``query_key, rank, key, score``.

    Equal scores go by ascending ``key``, a whole number. Null texts have no
    terms; queries without terms, or with none that occurs, give no rows. Rows
    that share a key are documents of their own; queries that share one are one.
    """
    held = staged(query_terms(queries, query_key, query_text), "query_terms")
    blocks = held.count() // BLOCK_TERMS + 1
    result = None
    for block in range(blocks):
        part = _rank_block(docs, key, text, held.where(F.pmod(F.xxhash64(query_key), F.lit(blocks)) == block), query_key, k)
        result = part if result is None else result.union(part)
    return result


def _rank_block(docs: DataFrame, key: str, text: str, held: DataFrame, query_key: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    by_query: dict = {}
    vocabulary: dict[bytes, int] = {}
    for row in held.collect():  # one block of queries, of a size that doesn't depend on the table
        by_query.setdefault(row[query_key], []).append(vocabulary.setdefault(bytes(row["term"]), len(vocabulary)))
    counts = staged(term_counts(docs, key, text, vocabulary), "term_counts")
    total, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    names = spark.createDataFrame(list(enumerate(by_query)), f"query long, `{query_key}` {held.schema[query_key].dataType.simpleString()}")
    if not total or not by_query:
        found = spark.createDataFrame([], "query long, doc long, score long")
    else:
        containing = _containing(counts, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in containing])
        tree = QueryTree([np.array(sorted(t)) for t in by_query.values()], weights)
        # Any k documents bound the k-th score from below. Only results are kept, never left out, by this.
        weakest = np.ones(len(by_query), dtype=np.int64)
        if total > 4 * FIRST_LOOK:
            look = _search(counts.sample(FIRST_LOOK / total, seed=0), tree, weakest, total, length, k)
            nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
            for row in look.withColumn("nth", nth).where(F.col("nth") == k).collect():
                weakest[row["query"]] = row["score"]
        found = _search(counts, tree, weakest, total, length, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    number = F.when(F.col("doc") != int(_NO_ID), F.col("doc")).alias(key)
    return ranked.join(F.broadcast(names), "query").select(query_key, "rank", number, "score")


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, "doc_id", "text", spark.read.parquet(f"{data_dir}/benchmark.parquet"), "item_id", "text")
