"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and hands on the columns of
``documents``; the last returns the place of every piece in a sequence.

    documents -> known language -> not toxic -> one of each group of near copies
              -> without repeated passages -> packed sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import languages, packing, simhash, substrings, toxicity
from barforge.llm.bpe import tokenizer_file
from barforge.llm.tables import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those far from all languages that occur."""
    model = languages.fit(docs, "text", "lang")
    return docs.where(languages.language("text", model)["accepted"])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    labelled = toxicity.labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    chain = toxicity.fit(labelled, ["low_quality", "toxic"])
    return docs.where(toxicity.toxicity("text", chain)["toxic"] < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Different texts stay even if they share an id. Documents without an id stay
    only where no near copy has one, and one of each group.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows, "text", "_row", shingle=3, max_bits=2).select("_row", "component_id").distinct()
    ids = rows.select("_row", "doc_id").distinct()
    by_id = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row")
    first = groups.join(ids, "_row").groupBy("component_id").agg(F.min(by_id).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has."""
    left = substrings.remove_repeats(docs, "doc_id", "text").select(docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 2048 tokens."""
    pieces = packing.tokenized(docs, "doc_id", "text", tokenizer_file())
    return packing.pack(staged(pieces, "pieces"), "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
