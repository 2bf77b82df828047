"""Explicit schemas for every input and output table.

Readers never infer types: a landed file whose columns drift fails loudly
instead of silently changing the meaning of a query.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TICKS = _struct(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("ms", LongType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("received_at", TimestampType()),
)

MINUTE_BARS = _struct(
    ("ticker", StringType()),
    ("source", StringType()),
    ("asset_class", StringType()),
    ("t", LongType()),
    ("o", DoubleType()),
    ("h", DoubleType()),
    ("l", DoubleType()),
    ("c", DoubleType()),
    ("v", LongType()),
    ("vw", DoubleType()),
    ("n", LongType()),
)

BAR_RESPONSES = _struct(
    ("response_id", LongType()),
    ("run_date", DateType()),
    ("source", StringType()),
    ("asset_class", StringType()),
    ("ticker", StringType()),
    ("timeframe", StringType()),
    ("from_day", DateType()),
    ("to_day", DateType()),
    ("chunk", IntegerType()),
    ("from_ms", LongType()),
    ("to_ms", LongType()),
    ("attempt", IntegerType()),
    ("key_id", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

ASSET_CONFIGS = _struct(
    ("pos", IntegerType()),
    ("asset_class", StringType()),
    ("enabled", BooleanType()),
    ("groups", ArrayType(StringType())),
    ("tickers", ArrayType(StringType())),
    ("validate", BooleanType()),
)

SOURCE_PAGES = _struct(
    ("page_id", LongType()),
    ("source_kind", StringType()),
    ("group_name", StringType()),
    ("market", StringType()),
    ("etf", StringType()),
    ("page_no", IntegerType()),
    ("http_status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("url", StringType()),
    ("body", StringType()),
)

TICKER_DETAILS = _struct(
    ("lookup_id", LongType()),
    ("ticker", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

PROGRESS_FILES = _struct(
    ("file_id", LongType()),
    ("saved_at", TimestampType()),
    ("path", StringType()),
    ("body", StringType()),
)

TABLES = {
    "ticks": TICKS,
    "minute_bars": MINUTE_BARS,
    "bar_responses": BAR_RESPONSES,
    "asset_configs": ASSET_CONFIGS,
    "source_pages": SOURCE_PAGES,
    "ticker_details": TICKER_DETAILS,
    "progress_files": PROGRESS_FILES,
}

# The eight values of one bar, in the vendor's field order.
BAR_VALUES = ["t", "o", "h", "l", "c", "v", "vw", "n"]

# A bar as stored: identity columns, timeframe and the eight values.
STORED_BAR = _struct(
    ("source", StringType()),
    ("asset_class", StringType()),
    ("ticker", StringType()),
    ("timeframe", StringType()),
    ("t", LongType()),
    ("o", DoubleType()),
    ("h", DoubleType()),
    ("l", DoubleType()),
    ("c", DoubleType()),
    ("v", LongType()),
    ("vw", DoubleType()),
    ("n", LongType()),
    ("day", DateType()),
)

PROGRESS = _struct(
    ("source", StringType()),
    ("asset_class", StringType()),
    ("ticker", StringType()),
    ("timeframe", StringType()),
    ("legacy", BooleanType()),
    ("last_day", DateType()),
)

WINDOWS = _struct(
    ("source", StringType()),
    ("asset_class", StringType()),
    ("ticker", StringType()),
    ("timeframe", StringType()),
    ("from_day", DateType()),
    ("to_day", DateType()),
    ("chunk", IntegerType()),
    ("from_ms", LongType()),
    ("to_ms", LongType()),
)

TABLES["stored_bars"] = StructType([f for f in STORED_BAR.fields if f.name != "day"])

# A bar as a packet file holds it, with what the file's path tells.
PACKET_BARS = StructType(
    [
        *_struct(
            ("asset_class", StringType()), ("ticker", StringType()), ("timeframe", StringType()),
            ("from_day", DateType()), ("to_day", DateType()),
        ),
        *[f for f in STORED_BAR.fields if f.name in BAR_VALUES],
    ]
)
