"""Assignment of documents to shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone. Each id
has its own random sequence of jumps to ever higher shard numbers; its shard is
the last one below the number of shards. Adding a shard therefore moves only
the documents whose next jump lands on it, and no table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.tables import numbered, text_or_empty


def jumps(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (below ``shards``) and ``next``, where the key would jump to.

    Every step draws a number in (0, 1] from the key and the shard it has
    reached, and divides the following shard number by it. A key makes about
    ln(shards) jumps; the fold has a step for each shard since more are possible.
    """
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def jump(state, _):
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(2**31))
        further = F.struct(
            state["next"].alias("shard"),
            F.floor((state["next"] + 1) / draw).cast("long").alias("next"),
        )
        return F.when(state["next"] < shards, further).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard if there were one more.

    Null keys share one shard.
    """
    placed = docs.withColumn("_jumps", jumps(F.col(key), shards))
    grown = F.when(F.col("_jumps.next") == shards, shards).otherwise(F.col("_jumps.shard"))
    return placed.withColumns(
        {"shard": F.col("_jumps.shard").cast("int"), "grown_shard": grown.cast("int")}
    ).drop("_jumps")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Place every document in a shard and number the documents of each shard from 0.

    ``size`` is the text's length in UTF-8 bytes plus 1 for its end; a null
    text counts as empty.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text_or_empty("text")) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text_or_empty("text"), "UTF-8")).alias("text_crc32"),
    )
    placed = assign_shards(docs, shards).withColumn("law", F.lit("key"))
    ordered = numbered(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")
    return ordered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
