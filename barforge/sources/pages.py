"""Landed universe documents: constituent CSVs, wiki pages, listings, ETF holdings, symbol lists.

Each page is one row of ``source_pages``; bodies are parsed with built-in
expressions (regular expressions, JSON into VARIANT), so pages are read where
they land, in parallel, with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.text import normalize_symbol, strip_space
from barforge.sources.responses import one_value

# One CSV field: a double-quoted field (quotes inside doubled) or plain text
# without commas or quotes. A record is fields separated by commas.
_CSV_FIELD = r'"[^"]*(?:""[^"]*)*"|[^,"]*'
_CSV_RECORD = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*$"

# Wiki constituent patterns: table rows of the tech index, and exchange link
# templates used by the industrial average pages. Line anchors follow line
# feeds only (the d flag).
WIKI_TABLE_ROW = r"(?md)^\| ([A-Z0-9]+) \|\|"
WIKI_LINK_TEMPLATE = r"\{\{(?:NYSE|NASDAQ) link\|([A-Z.]+)\}\}"
WIKI_TABLE_GROUPS = ("nasdaq100",)

# Index groups and the ETF whose holdings stand in for them.
GROUP_ETFS = {"sp500": "SPY", "nasdaq100": "QQQ", "dji": "DIA", "russell2000": "IWM"}

# Ticker-listing market of each asset class; unknown classes list as stocks.
CLASS_MARKETS = {"crypto": "crypto", "forex": "fx", "indices": "indices"}


def market_of(asset_class: Column) -> Column:
    expr = F.lit("stocks")
    for cls, market in CLASS_MARKETS.items():
        expr = F.when(asset_class == cls, F.lit(market)).otherwise(expr)
    return expr


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _csv_fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf",({_CSV_FIELD})"), 1)
    return F.transform(raw, _unquote)


def constituent_csv(pages: DataFrame, column: str = "Symbol") -> tuple[DataFrame, DataFrame]:
    """Symbols of the named column of each CSV page, and each page's status.

    The column is the first whose trimmed header equals ``column`` ignoring
    case. Records whose field count differs from the header's, or that are not
    valid CSV, are skipped. Returns (symbols: page_id, group_name, symbol;
    status: page_id, group_name, ok).
    """
    records = F.filter(
        F.transform(F.split(F.col("body"), "\n"), lambda line: F.regexp_replace(line, "\r$", "")),
        lambda line: line != "",
    )
    header = F.element_at(F.col("_records"), 1)
    header_fields = _csv_fields(header)
    position = F.array_position(
        F.transform(header_fields, lambda h: F.lower(strip_space(h))), F.lit(column.strip().lower())
    )
    parsed = pages.withColumn("_records", records).withColumns(
        {
            "_ok": F.coalesce(
                (F.col("http_status") == 200) & header.rlike(_CSV_RECORD) & (position > 0), F.lit(False)
            ),
            "_col": position.cast("int"),
            "_width": F.size(header_fields),
        }
    )
    status = parsed.select("page_id", "group_name", F.col("_ok").alias("ok"))
    rows = parsed.where("_ok").select(
        "page_id", "group_name", "_col", "_width", F.explode(F.slice("_records", 2, 1 << 30)).alias("record")
    )
    fields = _csv_fields(F.col("record"))
    symbols = (
        rows.where(F.col("record").rlike(_CSV_RECORD) & (F.size(fields) == F.col("_width")))
        .select("page_id", "group_name", normalize_symbol(F.element_at(fields, F.col("_col"))).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    return symbols, status


def wiki_constituents(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Symbols extracted from wiki pages by the group's pattern, and each page's status.

    The text is the body's ``parse.wikitext.*`` string. A page fails when its
    HTTP status is not 200, the text is missing, or nothing matches.
    """
    text = F.try_variant_get(F.try_parse_json(F.col("body")), "$.parse.wikitext['*']", "string")
    table_rows = F.regexp_extract_all(F.col("_text"), F.lit(WIKI_TABLE_ROW), 1)
    links = F.regexp_extract_all(F.col("_text"), F.lit(WIKI_LINK_TEMPLATE), 1)
    matches = F.when(F.col("group_name").isin(*WIKI_TABLE_GROUPS), table_rows).otherwise(links)
    parsed = pages.withColumn(
        "_text", F.when((F.col("http_status") == 200), text)
    ).withColumn("_matches", F.array_distinct(F.coalesce(matches, F.array().cast("array<string>"))))
    parsed = parsed.withColumn("ok", F.size("_matches") > 0)
    status = parsed.select("page_id", "group_name", "ok")
    symbols = parsed.where("ok").select("page_id", "group_name", F.explode("_matches").alias("symbol"))
    return symbols, status


def _results_tickers(body: Column, active_only: bool) -> Column:
    items = F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")

    def keep(e: Column) -> Column:
        if not active_only:
            return F.lit(True)
        active = F.variant_get(e, "$.active", "variant")
        return F.coalesce(
            (F.schema_of_variant(active) == "BOOLEAN") & F.try_variant_get(active, "$", "boolean"), F.lit(False)
        )

    tickers = F.transform(
        F.filter(items, keep),
        lambda e: F.when(
            F.schema_of_variant(F.variant_get(e, "$.ticker", "variant")) == "STRING",
            F.variant_get(e, "$.ticker", "string"),
        ),
    )
    return F.coalesce(tickers, F.array().cast("array<string>"))


def _is_object(body: Column) -> Column:
    doc = F.try_parse_json(body)
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & one_value(body), F.lit(False))


def _has_results_array(body: Column) -> Column:
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(body), "$.results", "variant"))
    return _is_object(body) & F.coalesce(kind.startswith("ARRAY"), F.lit(False))


def _page_set_status(forbidden: Column, broken: Column) -> Column:
    return (
        F.when(F.max(forbidden.cast("int")) == 1, F.lit("not_authorized"))
        .when(F.max(broken.cast("int")) == 1, F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def active_listings(pages: DataFrame) -> DataFrame:
    """Active symbols per market from the listing pages: market, status, symbol.

    A market is 'not_authorized' if any page was refused (403), 'error' if any
    other page failed or is not a JSON object with a results array, else 'ok'.
    Markets that are not ok give one row with a null symbol.
    """
    listing = pages.where(F.col("source_kind") == "listing")
    forbidden = F.col("http_status") == 403
    broken = (F.col("http_status") != 200) | ~_has_results_array(F.col("body"))
    per_page = listing.select(
        "market",
        forbidden.alias("forbidden"),
        broken.alias("broken"),
        _results_tickers(F.col("body"), active_only=True).alias("tickers"),
    )
    status = per_page.groupBy("market").agg(_page_set_status(F.col("forbidden"), F.col("broken")).alias("status"))
    symbols = (
        per_page.select("market", F.explode("tickers").alias("raw"))
        .select("market", normalize_symbol(F.col("raw")).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    return _symbols_by_status(status, symbols, ["market"])


def _symbols_by_status(status: DataFrame, symbols: DataFrame, keys: list[str]) -> DataFrame:
    ok = status.where(F.col("status") == "ok").join(symbols, keys, "inner")
    not_ok = status.where(F.col("status") != "ok").withColumn("symbol", F.lit(None).cast("string"))
    return ok.unionByName(not_ok)


def etf_constituents(pages: DataFrame) -> DataFrame:
    """Holdings of each index group's ETF: group_name, etf, status, symbol.

    'not_authorized' if any holdings page was refused (403); 'error' if there is
    no page, another page failed, or a body is not a JSON object; else 'ok'.
    """
    spark = pages.sparkSession
    groups = spark.createDataFrame(list(GROUP_ETFS.items()), "group_name string, etf string")
    holdings = pages.where(F.col("source_kind") == "etf_holdings").select(
        "etf",
        (F.col("http_status") == 403).alias("forbidden"),
        ((F.col("http_status") != 200) | ~_is_object(F.col("body"))).alias("broken"),
        _results_tickers(F.col("body"), active_only=False).alias("tickers"),
    )
    # The group table has one row per known ETF: a fixed, tiny broadcast side.
    per_group = F.broadcast(groups).join(holdings, "etf", "left")
    status = per_group.groupBy("group_name", "etf").agg(
        F.when(F.count("forbidden") == 0, F.lit("error"))
        .otherwise(_page_set_status(F.col("forbidden"), F.col("broken")))
        .alias("status")
    )
    symbols = (
        per_group.select("group_name", "etf", F.explode("tickers").alias("raw"))
        .select("group_name", "etf", normalize_symbol(F.col("raw")).alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    return _symbols_by_status(status, symbols, ["group_name", "etf"])


def symbol_lists(pages: DataFrame) -> DataFrame:
    """Symbols of landed list files: page_id, url, symbol, position, ok.

    '.txt' files hold one symbol per line ('#' comments and blank lines
    skipped); '.json' files hold an array of strings; any other extension, or a
    '.json' body that is not an array of strings, fails the file (one row with
    null symbol and position, ok false). Symbols are trimmed and upper-cased;
    position numbers the distinct symbols in order of first appearance.
    """
    lists = pages.where(F.col("source_kind") == "symbol_list")
    ext = F.lower(F.regexp_extract(F.col("url"), r"(\.[^./\\]*)$", 1))
    lines = F.filter(
        F.transform(F.split(F.col("body"), "\n"), lambda line: strip_space(line)),
        lambda line: (line != "") & ~line.startswith("#"),
    )
    doc = F.try_parse_json(F.col("body"))
    items = F.try_variant_get(doc, "$", "array<variant>")
    json_ok = F.coalesce(
        F.schema_of_variant(doc).startswith("ARRAY")
        & one_value(F.col("body"))
        & F.forall(items, lambda e: F.schema_of_variant(e) == "STRING"),
        F.lit(False),
    )
    json_values = F.transform(items, lambda e: F.variant_get(e, "$", "string"))
    parsed = lists.withColumns(
        {
            "ok": F.when(ext == ".txt", F.lit(True)).when(ext == ".json", json_ok).otherwise(F.lit(False)),
            "_values": F.when(ext == ".txt", lines).when(ext == ".json", json_values),
        }
    )
    failed = parsed.where(~F.col("ok")).select(
        "page_id", "url", F.lit(None).cast("string").alias("symbol"), F.lit(None).cast("int").alias("position"), "ok"
    )
    cleaned = F.filter(F.transform("_values", normalize_symbol), lambda s: s.isNotNull())
    distinct_in_order = F.array_distinct(cleaned)
    good = parsed.where("ok").select(
        "page_id", "url", "ok", F.posexplode(distinct_in_order).alias("position", "symbol")
    )
    return good.select("page_id", "url", "symbol", F.col("position").cast("int"), "ok").unionByName(failed)
