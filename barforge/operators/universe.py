"""Instrument universe: configured classes, groups and symbols become load targets.

Per asset class only the enabled configuration entry with the greatest ``pos``
counts. Its symbols are the union of its groups' symbols and its explicit
tickers; with ``validate`` set, explicit symbols the vendor does not know as
active are removed (group symbols are not validated). Failures that would make
a run load the wrong universe (an unknown group, a broken source, an empty
class) stop the job with ``raise_error`` inside the plan, so nothing is
collected to decide them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.text import normalize_symbol, strip_space
from barforge.sources import pages as pg

FREE_CSV_GROUPS = ("sp500",)
FREE_WIKI_GROUPS = ("nasdaq100", "dji")


def effective_entries(configs: DataFrame) -> DataFrame:
    """The enabled entry with the greatest pos of each asset class."""
    enabled = configs.where(F.col("enabled"))
    latest = enabled.groupBy("asset_class").agg(F.max("pos").alias("pos"))
    return enabled.join(latest, ["asset_class", "pos"], "left_semi")


def normalize_symbols(configs: DataFrame) -> DataFrame:
    """Distinct normalised explicit symbols of each entry with the list index of their first element."""
    items = configs.select("pos", "asset_class", F.posexplode(F.coalesce("tickers", F.array().cast("array<string>"))).alias("i", "raw"))
    cleaned = items.select("pos", "asset_class", "i", normalize_symbol(F.col("raw")).alias("symbol")).where(
        F.col("symbol").isNotNull()
    )
    return cleaned.groupBy("pos", "asset_class", "symbol").agg(F.min("i").cast("int").alias("position"))


def configured_groups(effective: DataFrame) -> DataFrame:
    """(asset_class, group_name) of the effective entries: trimmed, lower-cased, blanks skipped."""
    names = effective.select("asset_class", F.explode(F.coalesce("groups", F.array().cast("array<string>"))).alias("raw"))
    return (
        names.select("asset_class", F.lower(strip_space(F.col("raw"))).alias("group_name"))
        .where(F.col("group_name") != "")
        .distinct()
    )


def validate_symbols(effective: DataFrame, details: DataFrame) -> DataFrame:
    """Explicit symbols of entries with ``validate`` set, split into valid and invalid.

    A symbol's lookup is its latest ticker_details row (fetched_at, then
    lookup_id). Valid only for HTTP 200 with status 'OK' and results.active true.
    """
    candidates = normalize_symbols(effective.where(F.col("validate"))).select("asset_class", F.col("symbol").alias("ticker"))
    doc = F.try_parse_json(F.col("body"))
    active = F.variant_get(doc, "$.results.active", "variant")
    status = F.variant_get(doc, "$.status", "variant")
    verdict = details.select(
        "ticker",
        "fetched_at",
        "lookup_id",
        F.coalesce(
            (F.col("http_status") == 200)
            & F.schema_of_variant(doc).startswith("OBJECT")
            & (F.schema_of_variant(status) == "STRING")
            & (F.variant_get(status, "$", "string") == "OK")
            & (F.schema_of_variant(active) == "BOOLEAN")
            & F.try_variant_get(active, "$", "boolean"),
            F.lit(False),
        ).alias("good"),
    )
    latest = verdict.groupBy("ticker").agg(F.max_by("good", F.struct("fetched_at", "lookup_id")).alias("valid"))
    return candidates.join(latest, "ticker", "left").select(
        "asset_class", "ticker", F.coalesce("valid", F.lit(False)).alias("valid")
    )


def _fail_unless(df: DataFrame, condition, message) -> DataFrame:
    """Keep rows, but stop the job with ``message`` on any row where ``condition`` is false."""
    return df.where(F.when(condition, F.lit(True)).otherwise(F.raise_error(message)))


def resolve_groups(effective: DataFrame, pages: DataFrame) -> DataFrame:
    """Symbols of every configured group, preferring the free constituent source.

    sp500 reads its constituent CSV, nasdaq100 and dji their wiki pages; when
    that source is missing or failed, the group's ETF holdings are used ('ok'
    gives symbols, 'not_authorized' skips the group, 'error' fails the job).
    'all' takes the active listings of the class's market. Any other group
    fails the job. A skipped group gives one row with a null symbol.
    """
    groups = configured_groups(effective)

    csv_symbols, csv_status = pg.constituent_csv(
        pages.where((F.col("source_kind") == "constituent_csv") & F.col("group_name").isin(*FREE_CSV_GROUPS))
    )
    wiki_symbols, wiki_status = pg.wiki_constituents(
        pages.where((F.col("source_kind") == "wiki") & F.col("group_name").isin(*FREE_WIKI_GROUPS))
    )
    free_status = (
        csv_status.unionByName(wiki_status)
        .groupBy("group_name")
        .agg(F.bool_and("ok").alias("free_ok"))
    )
    free_symbols = csv_symbols.unionByName(wiki_symbols).select("group_name", "symbol").distinct()

    etf = pg.etf_constituents(pages)
    etf_status = etf.select("group_name", F.col("status").alias("etf_status")).distinct()
    listings = pg.active_listings(pages)
    listing_status = listings.select("market", F.col("status").alias("listing_status")).distinct()

    decided = (
        groups.withColumn("market", pg.market_of(F.col("asset_class")))
        .join(free_status, "group_name", "left")
        .join(etf_status, "group_name", "left")
        .join(listing_status, "market", "left")
    )
    known = F.col("group_name").isin(*pg.GROUP_ETFS) | (F.col("group_name") == "all")
    source = (
        F.when(F.col("group_name") == "all",
               F.when(F.col("listing_status") == "ok", F.lit("listing"))
               .when(F.col("listing_status") == "not_authorized", F.lit("skipped")))
        .when(F.coalesce(F.col("free_ok"), F.lit(False)), F.lit("free"))
        .when(F.col("etf_status") == "ok", F.lit("etf"))
        .when(F.col("etf_status") == "not_authorized", F.lit("skipped"))
    )
    decided = decided.withColumn("source", source)
    decided = _fail_unless(decided, known, F.format_string("unknown group '%s' for class %s", "group_name", "asset_class"))
    decided = _fail_unless(
        decided,
        F.col("source").isNotNull(),
        F.format_string("no usable constituent source for group '%s' of class %s", "group_name", "asset_class"),
    )

    from_free = decided.where(F.col("source") == "free").join(free_symbols, "group_name")
    from_etf = decided.where(F.col("source") == "etf").join(etf.select("group_name", "symbol"), "group_name")
    from_listing = decided.where(F.col("source") == "listing").join(
        listings.where(F.col("symbol").isNotNull()).select("market", "symbol"), "market"
    )
    skipped = decided.where(F.col("source") == "skipped").withColumn("symbol", F.lit(None).cast("string"))
    cols = ["asset_class", "group_name", "source", "symbol"]
    return (
        from_free.select(*cols)
        .unionByName(from_etf.select(*cols))
        .unionByName(from_listing.select(*cols))
        .unionByName(skipped.select(*cols))
        .distinct()
    )


def resolve_targets(configs: DataFrame, pages: DataFrame, details: DataFrame, source: str) -> tuple[DataFrame, DataFrame]:
    """Load targets (source, asset_class, ticker) and the invalid explicit symbols removed.

    A class whose symbols are empty before validation fails the job.
    """
    effective = effective_entries(configs)
    group_symbols = resolve_groups(effective, pages).where(F.col("symbol").isNotNull()).select(
        "asset_class", F.col("symbol").alias("ticker")
    )
    explicit = normalize_symbols(effective).select("asset_class", F.col("symbol").alias("ticker"))
    union = group_symbols.unionByName(explicit).distinct()
    sizes = union.groupBy("asset_class").agg(F.count(F.lit(1)).alias("n"))
    checked = _fail_unless(
        effective.select("asset_class").join(sizes, "asset_class", "left"),
        F.coalesce(F.col("n"), F.lit(0)) > 0,
        F.format_string("asset class %s resolves to no symbols", "asset_class"),
    )
    invalid = validate_symbols(effective, details).where(~F.col("valid")).select("asset_class", "ticker")
    targets = (
        union.join(checked.select("asset_class"), "asset_class", "left_semi")
        .join(invalid, ["asset_class", "ticker"], "left_anti")
        .select(F.lit(source).alias("source"), "asset_class", "ticker")
    )
    return targets, invalid
