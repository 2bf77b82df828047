"""Packing of tokenized documents into sequences of a fixed length.

Only the number of pieces of each length matters for packing, so the plan is
made on that histogram. Patterns of up to three lengths that fill a sequence
are enumerated, and non-negative least squares finds how often to repeat each
of them so that together they use up the histogram. The repeats are rounded
down; the pieces left over go by best fit into remaining gaps and new
sequences. Spark then numbers the pieces of each length, and the plan tells
each number its place.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barforge.llm.bpe import Remembered, byte_characters, tokenizer_file
from barforge.llm.tables import numbered, staged

SEQUENCE = 2048
#: Lengths are grouped into so many classes for the least-squares fit.
CLASSES = 256
PIECES = "piece int, start long, length long, ids_crc32 long"


def least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative x for which ``columns @ x`` is nearest to ``target`` (active set method)."""
    x, used = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], dtype=bool)
    tolerance = 1e-7 * max(1.0, np.abs(target).max())
    for _ in range(4 * len(target)):
        gain = columns.T @ (target - columns @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while used.any():
            part = columns[:, used]
            fit = np.linalg.solve(part.T @ part + 1e-9 * np.eye(part.shape[1]), part.T @ target)
            if fit.min() > 0:
                x[:] = 0
                x[used] = fit
                break
            now = x[used]
            low = fit <= 0
            step = np.min(now[low] / np.maximum(now[low] - fit[low], 1e-300))
            x[used] = now + step * (fit - now)
            used &= x > 1e-9
            x[~used] = 0
    return x


def full_patterns(classes: int) -> list[tuple[int, ...]]:
    """One to three length classes that add up to a full sequence, largest first."""
    pairs = [(a, classes - a) for a in range((classes + 1) // 2, classes)]
    triples = [
        (a, b, classes - a - b)
        for a in range(-(-classes // 3), classes - 1)
        for b in range((classes - a + 1) // 2, min(a, classes - a - 1) + 1)
    ]
    return [(classes,), *pairs, *triples]


def plan(histogram: dict[int, int], sequence: int = SEQUENCE, classes: int = CLASSES) -> list[tuple[int, list]]:
    """Contents of sequences: ``(how many alike, [(length, pieces of it in each), ...])``.

    Every piece of the histogram gets a place.
    """
    width = sequence // classes
    left = np.zeros(sequence + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    by_class = np.zeros(classes + 1, dtype=np.int64)
    np.add.at(by_class, -(-np.arange(sequence + 1) // width), left)
    patterns = full_patterns(classes)
    columns = np.zeros((classes + 1, len(patterns)))
    for i, pattern in enumerate(patterns):
        np.add.at(columns[:, i], list(pattern), 1)
    repeats = np.floor(least_squares(columns, by_class.astype(float)) + 1e-6).astype(np.int64)

    def take(of: int, count: int) -> list[list[int]]:
        """Runs ``[length, count]`` of pieces of a class, longest first."""
        runs = []
        for length in range(of * width, (of - 1) * width, -1):
            if count and (taken := min(count, int(left[length]))):
                left[length] -= taken
                count -= taken
                runs.append([length, taken])
        return runs

    open_: dict[int, list] = defaultdict(list)  # sequences by their free space
    for i in np.nonzero(repeats)[0]:
        pattern = patterns[i]
        alike = min(int(repeats[i]), *(int(by_class[c]) // pattern.count(c) for c in pattern))
        by_class[list(set(pattern))] -= [alike * pattern.count(c) for c in set(pattern)]
        slots = [take(c, alike) for c in pattern]
        slots[1:2] = [slots[1][::-1]] if len(slots) > 1 else []
        while alike:
            run = min(slot[0][1] for slot in slots)
            lengths = [slot[0][0] for slot in slots]
            open_[sequence - sum(lengths)].append((run, [(length, 1) for length in lengths]))
            alike -= run
            for slot in slots:
                slot[0][1] -= run
                if not slot[0][1]:
                    slot.pop(0)
    for length in range(sequence, 0, -1):
        count = int(left[length])
        while count:
            free = next((f for f in range(length, sequence + 1) if open_.get(f)), None)
            alike, held = open_[free].pop() if free else (-(-count // (sequence // length)), [])
            each = min((free or sequence) // length, count)
            filled = min(alike, count // each)
            if filled < alike and (free or filled * each < count):
                if free:
                    open_[free].append((alike - filled, held))
            count -= filled * each
            open_[(free or sequence) - each * length].append((filled, [*held, (length, each)]))
    return [entry for entries in open_.values() for entry in entries]


def places(contents: list[tuple[int, list]]) -> np.ndarray:
    """Rows ``length, first number, pieces in each sequence, first sequence, offset``, sorted."""
    rows, numbers, sequences = [], defaultdict(int), 0
    for alike, held in contents:
        offset = 0
        for length, each in held:
            rows.append((length, numbers[length], each, sequences, offset))
            numbers[length] += alike * each
            offset += length * each
        sequences += alike
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


@lru_cache(maxsize=1)
def _word_ids(content: str) -> Remembered:
    """Ids of a stretch of text without spaces, as little-endian 32-bit numbers.

    Printable ASCII and composed Latin letters only need lower-casing and the
    file's own split pattern, so just the merges of pieces not seen before run
    in the library. Everything else goes through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    file = json.loads(content)
    added = "|".join(regex.escape(token["content"]) for token in file["added_tokens"])
    plain = regex.compile(f"(?!.*(?:{added}))[!-~À-įı-ſ]*").fullmatch
    split = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
    symbols, merge = byte_characters(), tokenizer.model.tokenize
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def piece_ids(piece: str) -> bytes:
        return b"".join([packed[token.id] for token in merge(piece.encode().decode("latin-1").translate(symbols))])

    pieces = Remembered(piece_ids)

    def encode(word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return pieces[word.lower()]
        if plain(word):
            return b"".join([pieces[piece] for piece in split(word.lower())])
        return b"".join([packed[i] for i in tokenizer.encode(word, add_special_tokens=False).ids])

    return Remembered(encode)


def tokenized(docs: DataFrame, key: str, text: str, content: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: its ids and a closing id 0, cut only where too long.

    No token spans a space, so ids are looked up word by word.
    """

    def cut(batches):
        words = _word_ids(content)
        for batch in batches:
            rows, at = [], []
            for i, value in enumerate(batch.column(1)):
                ids = b"".join(map(words.__getitem__, (value.as_py() or "").replace("\n", " ").split(" "))) + bytes(4)
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[start : start + 4 * sequence]
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    at.append(i)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            arrays = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32())]
            names = [key, "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, columns[1:])], names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, {PIECES}")


def pack(pieces: DataFrame, key: str, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``key``, ``piece`` and ``length``."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(plan(histogram, sequence))
    starts = table[:, 0] << 44 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, length.to_numpy() << 44 | number.to_numpy(), side="right") - 1
        _, first, each, first_sequence, offset = table[at].T
        nth = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": first_sequence + nth // each, "offset": offset + nth % each * length})

    order = [key, "piece", "start", "ids_crc32"]
    ranked = numbered(pieces, "length", order, "_number")
    return ranked.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; a null text counts as empty."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(staged(tokenized(docs, "doc_id", "text", tokenizer_file()), "pieces"), "doc_id")
