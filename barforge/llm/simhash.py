"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's 64-bit fingerprint is the majority vote of the hashes of its word
shingles. Similar documents have fingerprints that differ in few bits.

Fingerprints within a few bits of each other are found with a vantage-point
tree. Each of its levels looks at its own group of bits and branches by the
Hamming distance of those bits to the vantage point. By the triangle inequality
two fingerprints that differ in k bits of a group lie at most k branches apart
on its level, so the branches of two linked fingerprints differ by at most the
linking distance, summed over all levels. A leaf is a shard. Each fingerprint
goes to its own leaf and to those whose boundary half the linking distance
reaches: two linked fingerprints always meet in a leaf halfway between them.
There their exact distance is taken.

However many fingerprints crowd together, each goes to the same few leaves, and
a leaf hands on only links that join its members to trees, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.components import connected_components
from barforge.llm.tables import staged

BITS = 64
SEED = 42
#: The vantage point of every level: its bits are an arbitrary, evenly mixed constant.
VANTAGE = np.uint64(0x9E3779B97F4A7C15)


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text as a signed 64-bit number; 0 if it has no words.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*runs, strict=False)]
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        block = np.array(hashes[start : start + 65_536], dtype="<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: str | Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def leaves(fingerprints: np.ndarray, max_bits: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint the leaves it goes to: positions of fingerprints, leaf numbers."""
    width = BITS // levels
    away = fingerprints ^ VANTAGE
    mask = np.uint64((1 << width) - 1)
    field = np.uint64(64 // levels)  # of the leaf number; wide enough for width + 1 branches
    own = np.zeros_like(away)
    for level in range(levels):
        branch = np.bitwise_count(away >> np.uint64(level * width) & mask).astype(np.uint64)
        own |= branch << np.uint64(level) * field
    steps = [s for level in range(levels) for s in (1 << level * int(field), -1 << level * int(field))]
    reach = (max_bits + 1) // 2
    shifts = {sum(c) for n in range(reach + 1) for c in combinations_with_replacement(steps, n)}
    offsets = np.array(sorted(s & 0xFFFFFFFFFFFFFFFF for s in shifts), dtype=np.uint64)
    at = np.repeat(np.arange(len(own)), len(offsets))
    return at, (own[:, None] + offsets[None, :]).ravel()


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by links of each node to the smallest node it reaches through them."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, root):
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _links_in_leaves(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Exact links within each leaf; rows come sorted by leaf."""
    rest = [np.empty(0, dtype=np.int64)] * 3

    def links(leaf, prints, node):
        found = [], []
        first, gap = np.arange(len(leaf)), 1
        while len(first := first[first + gap < len(leaf)]):
            first = first[leaf[first] == leaf[first + gap]]
            near = first[np.bitwise_count(prints[first] ^ prints[first + gap]) <= max_bits]
            found[0].append(node[near])
            found[1].append(node[near + gap])
            if sum(map(len, found[0])) > 2_000_000:
                kept = forest(*map(np.concatenate, found))
                found = [kept[0]], [kept[1]]
            gap += 1
        a, b = forest(*(np.concatenate(f) if f else np.empty(0, np.int64) for f in found))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["left", "right"])

    for batch in batches:
        new = [batch.column(i).to_numpy() for i in range(3)]
        leaf, prints, node = (np.concatenate(x) for x in zip(rest, new, strict=True))
        cut = np.searchsorted(leaf, leaf[-1]) if len(leaf) else 0  # the last leaf may go on
        yield links(leaf[:cut], prints[:cut].view(np.uint64), node[:cut])
        rest = [leaf[cut:], prints[cut:], node[cut:]]
    yield links(rest[0], rest[1].view(np.uint64), rest[2])


def near_links(prints: DataFrame, max_bits: int, levels: int = 16) -> DataFrame:
    """Links ``left, right`` that connect all nodes whose fingerprints are near.

    ``prints`` has distinct fingerprints: ``fingerprint`` and a ``node`` number.
    Two nodes are connected by the links, directly or through others, if
    and only if a chain of fingerprints leads from one to the other in which
    neighbours differ in at most ``max_bits`` bits.
    """

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 50_000):
                part = batch.slice(start, 50_000)
                print_, node = part.column(0).to_numpy(), part.column(1).to_numpy()
                at, leaf = leaves(print_.view(np.uint64), max_bits, levels)
                columns = [pa.array(leaf.view(np.int64)), pa.array(print_[at]), pa.array(node[at])]
                yield pa.RecordBatch.from_arrays(columns, names=["leaf", "fingerprint", "node"])

    placed = prints.select("fingerprint", "node").mapInArrow(place, "leaf long, fingerprint long, node long")
    return (
        placed.repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(lambda batches: _links_in_leaves(batches, max_bits), "left long, right long")
    )


def near_duplicates(docs: DataFrame, text: str, key: str, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """Rows ``<key>, fingerprint, component_id``: the group of near copies of each document.

    ``component_id`` is the smallest key of the group, the document itself
    included. Texts without words have fingerprint 0 and are linked like any
    other. Rows with a null key link others and get the group of their text, but
    never name one: it is null where no row of the group has a key.
    """
    prints = staged(docs.select(key, fingerprint(text, shingle).alias("fingerprint")), "simhash")
    # Fingerprints are linked as such, so that those only found on rows without a key connect others too.
    distinct = prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("first"))
    links = near_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    groups = connected_components(links, "left", "right").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(key, "fingerprint", "component_id")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents over 3-word shingles, linked at 2 or fewer differing bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicates(docs, "text", "doc_id", shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
