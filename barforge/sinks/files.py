"""Bars as CSV and JSON files, one file per instrument and day.

Files are written with Spark's writers into partition folders; a colon in a
ticker is escaped in the folder name by the writer and restored on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barforge.functions.numbers import plain_decimal
from barforge.schemas import BAR_VALUES

SINK_FORMATS = ("parquet", "csv", "json")


def sink_format(name: str) -> str:
    """Trimmed, case-insensitive format name; unknown formats are rejected."""
    fmt = (name or "").strip().lower()
    if fmt not in SINK_FORMATS:
        raise ValueError(f"unknown output format: {name!r}")
    return fmt


def csv_fields(bars: DataFrame) -> DataFrame:
    """Format bar values as the CSV text the files hold.

    Integers print plainly; doubles print their shortest plain decimal; absent
    vw and n print ``0``.
    """
    return bars.withColumns(
        {
            "t": F.col("t").cast("string"),
            "o": plain_decimal(F.col("o")),
            "h": plain_decimal(F.col("h")),
            "l": plain_decimal(F.col("l")),
            "c": plain_decimal(F.col("c")),
            "v": F.col("v").cast("string"),
            "vw": F.coalesce(plain_decimal(F.col("vw")), F.lit("0")),
            "n": F.coalesce(F.col("n").cast("string"), F.lit("0")),
        }
    )


def write_csv_files(bars: DataFrame, path: str, file_keys: Sequence[str], order: str = "t") -> None:
    """One CSV file with header t,o,h,l,c,v,vw,n per distinct ``file_keys``, rows in ``order``."""
    keys = list(file_keys)
    formatted = csv_fields(bars)
    (
        formatted.repartition(*keys)
        .sortWithinPartitions(*keys, order)
        .select(*keys, *BAR_VALUES)
        .write.mode("overwrite")
        .partitionBy(*keys)
        .option("header", True)
        .csv(path)
    )


def read_csv_files(spark: SparkSession, path: str, key_schema: Sequence[StructField]) -> DataFrame:
    """Read CSV bar files back as text fields, keys taken from the folders."""
    schema = StructType([StructField(c, StringType(), True) for c in BAR_VALUES] + list(key_schema))
    return spark.read.schema(schema).option("header", True).csv(path)


def json_bar_struct() -> F.Column:
    """A bar as a JSON object; zero or absent vw and n are left out."""
    return F.struct(
        "t", "o", "h", "l", "c", "v",
        F.when(F.col("vw") != 0, F.col("vw")).alias("vw"),
        F.when(F.col("n") != 0, F.col("n")).alias("n"),
    )


def write_json_arrays(bars: DataFrame, path: str, file_keys: Sequence[str], order: str = "t") -> None:
    """One file per ``file_keys`` holding a single JSON array of its bars in ``order``.

    A file is one instrument-day or one job's range, so its array is bounded by
    the calendar, not by the data volume.
    """
    keys = list(file_keys)
    arrays = bars.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_k"), json_bar_struct().alias("bar")))).alias("items")
    )
    text = arrays.select(*keys, F.to_json(F.transform("items", lambda x: x["bar"])).alias("value"))
    (
        text.repartition(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .partitionBy(*keys)
        .text(path)
    )


def read_json_arrays(spark: SparkSession, path: str, bar_schema: StructType, key_schema: Sequence[StructField]) -> DataFrame:
    """Read JSON array files back, one row per bar; omitted fields read as null."""
    schema = StructType(list(bar_schema.fields) + list(key_schema))
    return spark.read.schema(schema).option("multiLine", True).json(path)
