"""Run reports: what loaded, what failed and why, per run and per API key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions.timebuckets import bucket_start

DIGEST_SHOWN = 5  # entries printed before the '(+N more)' tail
DIGEST_FULL = 6  # up to this many failures print in full


def run_report(outcomes: DataFrame) -> DataFrame:
    """Distinct instruments that loaded ('success') and every failed job ('failed').

    Failures key on class and ticker, never ticker alone.
    """
    success = (
        outcomes.where(F.col("ok"))
        .select("asset_class", "ticker")
        .distinct()
        .select(
            F.lit("success").alias("kind"),
            "asset_class",
            "ticker",
            F.lit(None).cast("string").alias("date_range"),
            F.lit(None).cast("string").alias("reason"),
        )
    )
    failed = outcomes.where(~F.col("ok")).select(
        F.lit("failed").alias("kind"), "asset_class", "ticker", "date_range", "reason"
    )
    return success.unionByName(failed)


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Totals, bars per instrument and bars per API key (successful jobs only), in one pass.

    GROUPING SETS computes the three levels from one scan; failed jobs carry no
    key, so levels are told apart by grouping_id rather than by null keys. A
    blank row, which counts as no job, gives a run without jobs its total of zero.
    """
    used = outcomes.select("asset_class", "ticker", "key_id", "ok", "bars")
    blank = outcomes.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in used.schema])
    grouped = used.union(blank).groupingSets([[], ["asset_class", "ticker"], ["key_id"]], "asset_class", "ticker", "key_id").agg(
        F.grouping_id().alias("gid"),
        F.sum(F.when(F.col("ok"), F.col("bars")).otherwise(F.lit(0))).cast("long").alias("bars"),
        F.count_if(F.col("ok")).cast("long").alias("ok_jobs"),
        F.count_if(~F.col("ok")).cast("long").alias("failed"),
    )
    level = F.when(F.col("gid") == 7, F.lit("total")).when(F.col("gid") == 1, F.lit("ticker")).otherwise(F.lit("key"))
    return grouped.where((F.col("gid") == 7) | (F.col("ok_jobs") > 0)).select(
        level.alias("level"),
        "asset_class",
        "ticker",
        "key_id",
        F.coalesce(F.col("bars"), F.lit(0).cast("long")).alias("bars"),
        "ok_jobs",
        F.when(F.col("gid") == 7, F.col("failed")).alias("failed_jobs"),
    )


def failure_digest(failed: DataFrame) -> DataFrame:
    """One line of 'TICKER: REASON' entries joined by '; '.

    Six or fewer failures print in full; seven or more print five and
    ' (+N more)'. Only the first six rows by (asset_class, ticker) are ever
    brought together (a distributed top-k), whatever the number of failures.
    """
    order = ["asset_class", "ticker", "date_range"]
    head = failed.orderBy(*order).limit(DIGEST_FULL)
    entries = head.groupBy().agg(
        F.array_sort(F.collect_list(F.struct(*order, F.concat_ws(": ", "ticker", "reason").alias("entry")))).alias("items")
    )
    total = failed.groupBy().agg(F.count(F.lit(1)).alias("failures"))
    one = entries.withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k")
    texts = F.transform("items", lambda x: x["entry"])
    shown = F.when(F.col("failures") <= DIGEST_FULL, F.col("failures")).otherwise(F.lit(DIGEST_SHOWN))
    more = F.when(F.col("failures") <= DIGEST_FULL, F.lit(0)).otherwise(F.col("failures") - DIGEST_SHOWN)
    digest = F.concat(
        F.array_join(F.slice(texts, 1, shown.cast("int")), "; "),
        F.when(more > 0, F.format_string(" (+%d more)", more)).otherwise(F.lit("")),
    )
    return one.select(
        F.col("failures").cast("long").alias("failures"),
        shown.cast("long").alias("shown"),
        more.cast("long").alias("more"),
        F.coalesce(digest, F.lit("")).alias("digest"),
    )


def landing_audit(ranked: DataFrame) -> DataFrame:
    """Per daily run and final disposition: windows, retried windows and attempts."""
    finals = ranked.where(F.col("final"))
    return (
        finals.groupBy("run_date", "disposition")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.sum("attempts").alias("attempts"),
        )
        .select("run_date", "disposition", F.col("windows").cast("long"), F.col("retried").cast("long"), F.col("attempts").cast("long"))
    )


def key_request_rates(responses: DataFrame, limit_per_minute: int = 5) -> DataFrame:
    """Requests per API key and UTC minute, flagged when over the vendor's limit."""
    minute_ms = bucket_start(F.unix_millis("fetched_at"), "1min")
    per_minute = responses.groupBy("key_id", minute_ms.alias("_m")).agg(
        F.count_distinct("response_id").alias("requests")
    )
    return per_minute.select(
        "key_id",
        F.timestamp_millis("_m").alias("minute_start"),
        F.col("requests").cast("long"),
        (F.col("requests") > limit_per_minute).alias("over_limit"),
    )
