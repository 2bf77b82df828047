"""Helpers shared by the corpus operators: staged tables and gapless numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.workspace import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared job folder and read it back.

    Later steps then start from files that every executor can reach, whatever
    happens to the executors that computed them.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], into: str, blocks: int = 1024) -> DataFrame:
    """Add ``into``: gapless positions from 0 within each value of ``group``.

    A group may hold any share of the rows: it is cut into ``blocks`` hashed
    blocks that are numbered apart and then shifted by the sizes of the blocks
    before them. Rows equal in all of ``order`` may swap places.
    """
    cut = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = cut.groupBy(group, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_block").alias("_at"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_at"))
    return (
        cut.withColumn("_within", within)
        .join(starts, same)
        .withColumn(into, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_block", "_group", "_at", "_start", "_within")
    )


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
