"""Read the landed Parquet tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barforge.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_parquet(reader, path: str):
    """Open ``path`` as a file stream: a folder of landed files, or one landed file.

    A file stream watches a folder; a single landed file is watched through its
    folder with a filter on its name.
    """
    if path.rstrip("/").endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
