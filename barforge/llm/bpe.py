"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Applying merges in order is the same as choosing tokens of which every two
neighbours are compatible: merging their symbols afresh gives the same two
tokens again. So each prefix of a word has exactly one possible last token,
found from left to right. No token is longer than the longest the merge list
can build; that length is the lookahead. Once all possibilities within it share
a beginning, those tokens can no longer change and are emitted. Memory stays
constant for words of any length.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import math
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_TOKENIZER = "word_bpe_49k.json"
#: Encoded words and checked token pairs that a process keeps at most.
REMEMBERED = 600_000


def tokenizer_file(path: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Content of a tokenizer file; its folder defaults to TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Results of a function by argument, forgotten all at once when they are too many."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in token texts.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes text by a tokenizer file of lower-case words with an end mark."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.symbols = byte_characters()
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.rank: dict[tuple[str, str], int] = {(a, b): i for i, (a, b) in enumerate(model["merges"])}
        self.made_of = {a + b: (a, b) for a, b in self.rank}
        self.lookahead = max(len(t.removesuffix(self.end)) for t in self.made_of)
        self.right_edge = Remembered(lambda token: self._edge(token, 1))
        self.left_edge = Remembered(lambda token: self._edge(token, 0))
        self.proper = Remembered(self._is_proper)
        self.fits = Remembered(lambda pair: self.proper[pair[1]] and not self._merges_across(*pair))
        self.pieces_ids = Remembered(self._encode_piece)
        self.words = Remembered(self._encode_word)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Parts at one edge of a token, each with the rank of the merge that takes it up."""
        parts, taken = [(token, math.inf)], self.made_of.get(token)
        while taken:
            parts.append((taken[side], self.rank[taken]))
            taken = self.made_of.get(taken[side])
        return parts

    def _merges_across(self, left: str, right: str, before: float = math.inf) -> bool:
        """Whether a merge of rank under ``before`` joins parts of two neighbouring tokens.

        Among merges of one rank the leftmost comes first, so a part on the left
        is gone at its own rank, and one on the right is still there.
        """
        for a, a_taken in self.right_edge[left]:
            for b, b_taken in self.left_edge[right]:
                rank = self.rank.get((a, b), math.inf)
                if rank < a_taken and rank <= b_taken and rank < before:
                    return True
        return False

    def _is_proper(self, token: str) -> bool:
        """Whether merging the token's symbols gives the token."""
        if token not in self.made_of:
            return True
        a, b = self.made_of[token]
        return self.proper[a] and self.proper[b] and not self._merges_across(a, b, self.rank[a, b])

    def transduce(self, symbols: str) -> Iterator[str]:
        """Tokens of one word, each as soon as it is stable.

        ``last`` has the token that ends at a position, and where that token
        begins, for the positions since the last stable one that were needed.
        """
        size, stable, reach = len(symbols), 0, self.lookahead
        known, fits = self.ids, self.fits
        last: dict[int, tuple[str, int]] = {0: ("", 0)}

        def ending(at: int) -> tuple[str, int]:
            end = self.end if at == size else ""
            for start in range(max(stable, at - reach), at):
                token = symbols[start:at] + end
                if token in known and fits[(last.get(start) or ending(start))[0], token]:
                    last[at] = token, start
                    return last[at]
            raise ValueError(f"no token ends at {at} in {symbols!r}")

        for at in range(3 * reach, size, 3 * reach):
            open_ends = set(range(at - reach + 1, at + 1))
            while len(open_ends) > 1:
                latest = max(open_ends)
                open_ends.remove(latest)
                open_ends.add((last.get(latest) or ending(latest))[1])
            before, stable = stable, open_ends.pop()
            yield from self._back(last, stable, before)
            last = {k: v for k, v in last.items() if k >= stable}
        ending(size)
        yield from self._back(last, size, stable)

    @staticmethod
    def _back(last: dict[int, tuple[str, int]], end: int, start: int) -> list[str]:
        tokens = []
        while end > start:
            token, end = last[end]
            tokens.append(token)
        return tokens[::-1]

    def _encode_word(self, word: str) -> bytes:
        """Ids of a stretch of text without spaces, as little-endian 32-bit numbers."""
        ids = b""
        for part in self.split_added.split(word):
            if part in self.added:
                ids += self.added[part].to_bytes(4, "little")
                continue
            # Lower case letter by letter: a capital sigma has one small form here.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids += b"".join(map(self.pieces_ids.__getitem__, self.pieces.findall(plain)))
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        symbols = "".join([self.symbols[b] for b in piece.encode()])
        return b"".join([self.ids[t].to_bytes(4, "little") for t in self.transduce(symbols)])

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit numbers. No token spans white space."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class Decoder:
    """Turns ids into text step by step.

    A character may be spread over several tokens; its first bytes are the
    state that waits for the rest. Either the tokens' own texts are joined by
    spaces, as they stand in the file, or, with ``readable``, the bytes that they stand for.
    """

    def __init__(self, encoder: Encoder, readable: bool = False):
        names = {i: t for t, i in (encoder.ids | encoder.added).items()}
        self.between = b"" if readable else b" "
        if readable:
            byte = {c: bytes([b]) for b, c in enumerate(encoder.symbols)}
            added = set(encoder.added)
            self.bytes = {
                i: t.encode()
                if t in added
                else b"".join(byte[c] for c in t.removesuffix(encoder.end)) + b" " * t.endswith(encoder.end)
                for i, t in names.items()
            }
        else:
            self.bytes = {i: t.encode() for i, t in names.items()}

    def decode(self, ids: np.ndarray, step: int = 65_536) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), step):
            joined = self.between.join(map(self.bytes.__getitem__, ids[start : start + step].tolist()))
            yield state.decode((self.between if start else b"") + joined)
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def coders(content: str) -> tuple[Encoder, Decoder]:
    encoder = Encoder(content)
    return encoder, Decoder(encoder)


def encode_and_decode(docs: DataFrame, text: str, content: str) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of a text column.

    Hashes are lower-case hexadecimal: of the ids as little-endian 32-bit
    numbers, and of the decoded text in UTF-8. Null texts count as empty.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        encoder, decoder = coders(content)
        rows = []
        for value in texts:
            ids = encoder.encode(value or "")
            decoded = hashlib.sha256()
            for part in decoder.decode(np.frombuffer(ids, dtype="<u4")):
                decoded.update(part.encode())
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("_coded", coded(text)).select("*", "_coded.*").drop("_coded")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every whole document with the word tokenizer in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, "text", tokenizer_file()).drop("text")
