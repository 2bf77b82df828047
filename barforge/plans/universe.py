"""Universe jobs: read landed constituent sources and resolve load targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import universe as uni
from barforge.plans.defaults import SOURCE
from barforge.sources import pages as pg
from barforge.sources.tables import read_table
from barforge.workspace import job_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_pages")


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit symbols of each configuration entry, trimmed, upper-cased and deduplicated."""
    return uni.normalize_symbols(read_table(spark, data_dir, "asset_configs")).select(
        "pos", "asset_class", "symbol", "position"
    )


def read_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of landed list files (text or JSON); files of other types fail."""
    return pg.symbol_lists(_pages(spark, data_dir)).select("page_id", "url", "symbol", "position", "ok")


def read_constituent_csv(spark: SparkSession, data_dir: str, column: str = "Symbol") -> DataFrame:
    """The symbol column of each landed constituent CSV; failed pages give one null row."""
    pages = _pages(spark, data_dir).where(F.col("source_kind") == "constituent_csv")
    symbols, status = pg.constituent_csv(pages, column)
    failed = status.where(~F.col("ok")).select("page_id", "group_name", F.lit(None).cast("string").alias("symbol"), "ok")
    return symbols.withColumn("ok", F.lit(True)).unionByName(failed)


def extract_wiki_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index constituents found in landed wiki pages; pages without a match give one null row."""
    pages = _pages(spark, data_dir).where(F.col("source_kind") == "wiki")
    symbols, status = pg.wiki_constituents(pages)
    failed = status.where(~F.col("ok")).select("page_id", "group_name", F.lit(None).cast("string").alias("symbol"), "ok")
    return symbols.withColumn("ok", F.lit(True)).unionByName(failed)


def active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active symbols of each market from the landed ticker listings."""
    return pg.active_listings(_pages(spark, data_dir)).select("market", "status", "symbol")


def etf_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of each index group's ETF from the landed holdings pages."""
    return pg.etf_constituents(_pages(spark, data_dir)).select("group_name", "etf", "status", "symbol")


def resolve_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols of every configured group, from the free source or the ETF fallback."""
    effective = uni.effective_entries(read_table(spark, data_dir, "asset_configs"))
    return uni.resolve_groups(effective, _pages(spark, data_dir))


def validate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit symbols of validating classes, marked valid or invalid by the vendor lookups."""
    effective = uni.effective_entries(read_table(spark, data_dir, "asset_configs"))
    return uni.validate_symbols(effective, read_table(spark, data_dir, "ticker_details"))


def targets(
    spark: SparkSession, data_dir: str, source: str = SOURCE, configs: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load targets and invalid symbols of the landed configuration, or of ``configs``."""
    return uni.resolve_targets(
        configs or read_table(spark, data_dir, "asset_configs"),
        _pages(spark, data_dir),
        read_table(spark, data_dir, "ticker_details"),
        source,
    )


def resolve_targets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load targets of the configured universe; writes the targets and the invalid symbols removed."""
    out = out or job_dir(spark, "targets", data_dir)
    found, invalid = targets(spark, data_dir)
    # Targets and the invalid symbols removed are written in one pass, as two
    # partitions of one table.
    both = found.withColumn("kind", F.lit("target")).unionByName(
        invalid.select(F.lit(SOURCE).alias("source"), "asset_class", "ticker", F.lit("invalid_symbol").alias("kind"))
    )
    both.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/universe")
    return spark.read.schema("source string, asset_class string, ticker string, kind string").parquet(
        f"{out}/universe"
    ).where(F.col("kind") == "target").drop("kind")
