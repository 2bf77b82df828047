"""Removal of passages that an earlier document already has.

Every run of ``window`` words is compared with those of all other documents by
its 64-bit hash, so two different runs with one hash would count as the same.

1. Entries. Of every ``window`` words the 5 words with the smallest hash are an
   entry, about one entry for five words. Two documents that share a
   window share its entry, so windows whose entry only one document has are not looked up.
2. Windows. The hashes of the others are looked up among those of all documents.
3. The words under a window that an earlier document has are removed. Windows
   overlap, so a longer passage goes as a whole, also if its parts stand in different documents.

A passage may stand in any share of the documents. Occurrences that meet in one
batch are settled there, and only one of them is sent on to be compared with other batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.bpe import Remembered

ENTRY = 5
_SPACED_WORD = re.compile(rb"[\x20\x09-\x0d]*[^\x20\x09-\x0d]+")
SPOTS = "spot long, doc long, settled boolean, hash long"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode().split()


_word_hash = Remembered(lambda word: xxhash.xxh64_intdigest(word, 7))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_word_hash.__getitem__, words), dtype=np.uint64, count=len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total += hashes[i : i + count]
        total *= np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def entries(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window the hash of its index entry."""
    if len(hashes) < window:
        return np.empty(0, dtype=np.uint64)
    size = min(ENTRY, window)
    return sliding_window_view(run_hashes(hashes, size), window - size + 1).min(axis=1)


def _settle(hashes: np.ndarray, docs: np.ndarray, first_too: bool) -> Iterator[pa.RecordBatch]:
    """Settle what one batch shows about runs of words, and send on one of each.

    A settled row says that its document's run is shared. Those rows travel
    under a number of their own, so that no common passage gathers them.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new_hash = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
    once = new_hash | np.r_[True, docs[1:] != docs[:-1]][: len(hashes)]
    hashes, docs, first = hashes[once], docs[once], new_hash[once]
    shared = ~first
    if first_too:
        shared |= first & np.r_[~first[1:], False][: len(first)]
    spot = np.concatenate([hashes[first], hashes[shared] ^ docs[shared].view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)])
    settled = np.arange(len(spot)) >= first.sum()
    columns = [
        spot.view(np.int64),
        np.concatenate([docs[first], docs[shared]]),
        settled,
        np.where(settled, np.concatenate([hashes[first], hashes[shared]]), np.uint64(0)).view(np.int64),
    ]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["spot", "doc", "settled", "hash"])


def _compare(batches: Iterator[pa.RecordBatch], first_too: bool) -> Iterator[pa.RecordBatch]:
    """From rows sorted by spot and document, the documents that share a run with an earlier one."""
    last_spot, first_doc = None, None
    for batch in batches:
        spot, doc, settled, hashes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        yield _shared(doc[settled], hashes[settled])
        spot, doc = spot[~settled], doc[~settled]
        if not len(spot):
            continue
        new = np.r_[spot[0] != last_spot, spot[1:] != spot[:-1]]
        begins = np.maximum.accumulate(np.where(new, np.arange(len(spot)), -1))
        firsts = np.where(begins < 0, first_doc if first_doc is not None else 0, doc[begins])
        later = doc != firsts
        yield _shared(doc[later], spot[later])
        if first_too:
            begun, at = np.unique(spot[later], return_index=True)
            yield _shared(firsts[later][at], begun)
        last_spot, first_doc = spot[-1], firsts[-1]


def _shared(doc: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(hashes)], names=["doc", "hash"])


def _found(docs: DataFrame, inputs: list[str], emit: Callable, first_too: bool) -> DataFrame:
    """Per document the hashes of runs that it shares: ``doc, hashes``.

    ``emit`` gives the hashes to look up from the columns ``inputs`` of a row. With
    ``first_too`` the first document that has a run learns of it as well.
    """

    def send(batches):
        for batch in batches:
            found, owners, size = [], [], 0
            for doc, *values in zip(*(batch.column(name) for name in ["doc", *inputs]), strict=True):
                found.append(emit(*(v.as_py() for v in values)))
                owners.append(doc.as_py())
                size += len(found[-1])
                if size > 4_000_000:
                    yield from _settle(np.concatenate(found), np.repeat(np.array(owners), [*map(len, found)]), first_too)
                    found, owners, size = [], [], 0
            if found:
                yield from _settle(np.concatenate(found), np.repeat(np.array(owners), [*map(len, found)]), first_too)

    sent = docs.mapInArrow(send, SPOTS)
    compared = (
        sent.repartition("spot")
        .sortWithinPartitions("spot", "doc")
        .mapInArrow(lambda batches: _compare(batches, first_too), "doc long, hash long")
    )
    return compared.groupBy("doc").agg(F.collect_set("hash").alias("hashes"))


def covered(hit: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Words under any of the windows that are hit."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, np.nonzero(hit)[0], 1)
    np.add.at(change, np.nonzero(hit)[0] + window, -1)
    return np.cumsum(change)[:n_words] > 0


def remove_repeats(docs: DataFrame, key: str, text: str, window: int = 13) -> DataFrame:
    """The rows of ``docs`` without words that an earlier document has in a window.

    A word is removed if it lies in ``window`` consecutive words that also stand,
    in this order, in a document with a smaller key. All is judged on the
    input, not on what is left of it. White space before a removed word goes
    with it; a text that loses nothing stays as it is. Null texts have no words.
    Rows with a null key are kept whole, and rows with the same key count as one
    document. ``n_words`` and ``n_removed`` are added, in place of columns of that name.
    """
    others = [c for c in docs.columns if c not in (key, text, "n_words", "n_removed")]
    # Without other columns there is no "rest": a constant one would be planned away in one pass only,
    # which then could not share the exchange.
    rest = [F.struct(*others).alias("rest")] if others else []
    every = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body"), *rest)
    # Each of the three passes reads the texts from this one exchange.
    texts = every.where("doc is not null").repartition("doc")

    def of_entries(value):
        return np.unique(entries(word_hashes(words_of(value)), window))

    def of_windows(value, shared):
        hashes = word_hashes(words_of(value))
        candidates = np.isin(entries(hashes, window), np.array(shared, dtype=np.int64).view(np.uint64))
        return run_hashes(hashes, window)[candidates]

    by_entry = _found(texts, ["body"], of_entries, first_too=True)
    by_window = _found(texts.join(by_entry, "doc"), ["body", "hashes"], of_windows, first_too=False)

    def keep(batches):
        for batch in batches:
            n_words, n_removed, left = [], [], []
            for body, shared in zip(batch.column("body"), batch.column("hashes"), strict=True):
                value = body.as_py()
                words = words_of(value)
                gone = np.zeros(len(words), dtype=bool)
                if shared.is_valid:
                    lookup = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
                    gone = covered(np.isin(run_hashes(word_hashes(words), window), lookup), len(words), window)
                if gone.any():
                    spaced = _SPACED_WORD.findall(value.encode())
                    value = b"".join(w for w, g in zip(spaced, gone.tolist(), strict=True) if not g).decode()
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                left.append(value)
            counted = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            arrays = [batch.column("doc"), pa.array(left, pa.string()), *counted, *([batch.column("rest")] if others else [])]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc", "body", "n_words", "n_removed", "rest"][: len(arrays)])

    without_key = every.where("doc is null").withColumn("hashes", F.lit(None).cast("array<long>"))
    found = texts.join(by_window, "doc", "left").select(*without_key.columns).union(without_key)
    kind = f", rest {every.schema['rest'].dataType.simpleString()}" if others else ""
    left = found.mapInArrow(keep, f"doc long, body string, n_words long, n_removed long{kind}")
    named = {key: F.col("doc"), text: F.col("body")} | {c: F.col("rest").getField(c) for c in others}
    columns = [named[c].alias(c) for c in docs.columns if c in named]
    return left.select(*columns, "n_words", "n_removed")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 or more words from earlier documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    left = remove_repeats(docs, "doc_id", "text")
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
