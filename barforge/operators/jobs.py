"""Request windows, final attempts, job assembly and job outcomes.

A job is (source, asset_class, ticker, timeframe, from_day, to_day); its
expected windows are the request windows that tile its range (chunk 0..n-1,
see ``progress.split_ranges``). A window's final attempt is its landed row with
the greatest fetched_at, then attempt, then response_id. A job is assembled
when every expected window's final attempt was kept or skipped; one failed or
missing window discards the whole job.

Everything after the row-local decode runs inside one hash partitioning by the
job key: the final-attempt ranking (window key), the per-job completeness and
bar offsets, and the job outcomes are window functions and aggregations over
that partitioning, so the responses shuffle exactly once. A job's rows are
bounded by its window count (a two-year minute backfill is 22 windows), so no
group grows with the table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.timeframes import max_window_days_col
from barforge.sources.responses import KEEP, SKIP
from barforge.workspace import stored

JOB_KEY = ["source", "asset_class", "ticker", "timeframe", "from_day", "to_day"]
WINDOW_KEY = [*JOB_KEY, "chunk"]
INSTRUMENT_KEY = ["source", "asset_class", "ticker"]


def expected_windows(from_day: Column, to_day: Column, timeframe: Column) -> Column:
    """Number of request windows that tile the range."""
    days = F.datediff(to_day, from_day) + 1
    size = max_window_days_col(timeframe)
    return F.when(days > 0, F.ceil(days / size).cast("int")).otherwise(F.lit(0))


def window_first_day(from_day: Column, chunk: Column, timeframe: Column) -> Column:
    return F.date_add(from_day, chunk * max_window_days_col(timeframe))


def landed_in_run(responses: DataFrame, run_date: date, path: str) -> DataFrame:
    """All landed attempts of the jobs of which ``run_date`` landed any.

    The jobs are written to ``path`` first: Spark then knows how few they are
    and need not shuffle the response bodies to find theirs.
    """
    of_run = responses.where(F.col("run_date") == F.lit(run_date)).select(*JOB_KEY).distinct()
    return responses.join(stored(of_run, path), JOB_KEY, "left_semi")


def rank_attempts(classified: DataFrame) -> DataFrame:
    """Co-locate each job's attempts and mark final attempts and unique rows.

    Adds ``final`` (the window's final attempt, one row even if landed twice),
    ``unique_row`` (first copy of each response_id) and ``attempts`` (distinct
    response ids of the window).
    """
    by_job = classified.repartition(*JOB_KEY)
    newest = Window.partitionBy(*WINDOW_KEY).orderBy(
        F.col("fetched_at").desc(), F.col("attempt").desc(), F.col("response_id").desc()
    )
    copies = Window.partitionBy(*WINDOW_KEY, "response_id").orderBy("response_id")
    window = Window.partitionBy(*WINDOW_KEY)
    return by_job.withColumns(
        {
            "final": F.row_number().over(newest) == 1,
            "unique_row": F.row_number().over(copies) == 1,
            "attempts": F.size(F.collect_set("response_id").over(window)).cast("long"),
        }
    )


def judge_windows(finals: DataFrame) -> DataFrame:
    """Per final attempt: the job's expected window count, completeness and bar offset.

    Input rows are final attempts (one per window) partitioned by job key.
    Adds ``n_windows``, ``in_range``, ``assembled`` and ``bar_offset`` (bars of
    the job's kept windows with lower chunk numbers).
    """
    n_windows = expected_windows(F.col("from_day"), F.col("to_day"), F.col("timeframe"))
    in_range = (F.col("chunk") >= 0) & (F.col("chunk") < F.col("n_windows"))
    good = F.col("in_range") & F.col("disposition").isin(KEEP, SKIP)
    kept_bars = F.when(F.col("in_range") & (F.col("disposition") == KEEP), F.size("bars")).otherwise(F.lit(0))
    job = Window.partitionBy(*JOB_KEY)
    earlier = job.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return (
        finals.withColumn("n_windows", n_windows)
        .withColumn("in_range", in_range)
        .withColumns(
            {
                "assembled": F.size(F.collect_set(F.when(good, F.col("chunk"))).over(job)) == F.col("n_windows"),
                "bar_offset": F.coalesce(F.sum(kept_bars).over(earlier), F.lit(0)).cast("long"),
            }
        )
    )


def assembled_bars(judged: DataFrame) -> DataFrame:
    """Bars of assembled jobs, numbered from 0 by chunk, then position in the response."""
    kept = judged.where(F.col("assembled") & F.col("in_range") & (F.col("disposition") == KEEP))
    exploded = kept.select(*JOB_KEY, "chunk", "run_date", "key_id", "bar_offset", F.posexplode("bars").alias("pos", "bar"))
    return exploded.select(
        *JOB_KEY,
        "chunk",
        "run_date",
        (F.col("bar_offset") + F.col("pos")).alias("bar_no"),
        "bar.*",
    )


def job_outcomes(judged: DataFrame) -> DataFrame:
    """One outcome per job found among the final attempts.

    ok when assembled with at least one bar; reason null when ok, 'no data' when
    assembled but empty, else a text about the lowest-chunk failed or missing
    window. key_id is that of the last window's final attempt when ok. last_day
    is to_day, or the day before the first skipped window when one was skipped.
    """
    return outcome_columns(job_stats(judged))


def planned_outcomes(planned_jobs: DataFrame, judged: DataFrame) -> DataFrame:
    """Outcomes of planned jobs; a job none of whose windows landed fails on window 0."""
    stats = job_stats(judged).drop("run_date", "n_windows")
    joined = planned_jobs.select(*JOB_KEY).join(stats, JOB_KEY, "left")
    return outcome_columns(
        joined.withColumns(
            {
                "n_windows": expected_windows(F.col("from_day"), F.col("to_day"), F.col("timeframe")),
                "run_date": F.lit(None).cast("date"),
            }
        )
    )


def job_stats(judged: DataFrame) -> DataFrame:
    """Per-job aggregates of the judged final attempts."""
    in_range = F.col("in_range")
    good = in_range & F.col("disposition").isin(KEEP, SKIP)
    agg = judged.groupBy(*JOB_KEY).agg(
        F.max("run_date").alias("run_date"),
        F.first("n_windows").alias("n_windows"),
        F.first("assembled").alias("assembled"),
        F.sum(F.when(in_range & (F.col("disposition") == KEEP), F.size("bars")).otherwise(0)).cast("long").alias("n_bars"),
        F.collect_set(F.when(in_range, F.col("chunk"))).alias("landed"),
        F.min_by(F.struct("chunk", "reason"), F.when(in_range & ~good, F.col("chunk"))).alias("first_bad"),
        F.max_by("key_id", F.when(in_range, F.col("chunk"))).alias("last_key"),
        F.min(F.when(in_range & (F.col("disposition") == SKIP), F.col("chunk"))).alias("first_skip"),
    )
    return agg


def outcome_columns(agg: DataFrame) -> DataFrame:
    """Outcome rows from per-job aggregates (also used for planned jobs with nothing landed)."""
    all_chunks = F.when(F.col("n_windows") > 0, F.sequence(F.lit(0), F.col("n_windows") - 1)).otherwise(F.array().cast("array<int>"))
    missing = F.array_min(F.array_except(all_chunks, F.coalesce(F.col("landed"), F.array().cast("array<int>"))))
    bad_chunk = F.col("first_bad.chunk")
    use_missing = missing.isNotNull() & (bad_chunk.isNull() | (missing < bad_chunk))
    failure = F.when(
        use_missing, F.format_string("window %d: no response landed", missing)
    ).otherwise(F.format_string("window %d: %s", bad_chunk, F.col("first_bad.reason")))
    ok = F.coalesce(F.col("assembled"), F.lit(False)) & (F.coalesce(F.col("n_bars"), F.lit(0)) > 0)
    no_data = F.coalesce(F.col("assembled"), F.lit(False)) & (F.coalesce(F.col("n_bars"), F.lit(0)) == 0)
    skip_day = F.date_sub(window_first_day(F.col("from_day"), F.col("first_skip"), F.col("timeframe")), 1)
    return agg.select(
        *JOB_KEY,
        "run_date",
        ok.alias("ok"),
        F.concat_ws("..", F.date_format("from_day", "yyyy-MM-dd"), F.date_format("to_day", "yyyy-MM-dd")).alias("date_range"),
        F.when(ok, F.col("n_bars")).otherwise(F.lit(0).cast("long")).alias("bars"),
        F.when(ok, F.lit(None).cast("string")).when(no_data, F.lit("no data")).otherwise(failure).alias("reason"),
        F.when(ok, F.col("last_key")).alias("key_id"),
        F.when(ok, F.when(F.col("first_skip").isNull(), F.col("to_day")).otherwise(skip_day)).alias("last_day"),
    )


def decoded_bars(finals: DataFrame) -> DataFrame:
    """Bars of every kept final attempt, one row per results element, as delivered."""
    kept = finals.where(F.col("disposition") == KEEP)
    exploded = kept.select("response_id", *WINDOW_KEY, F.posexplode("bars").alias("pos", "bar"))
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        *WINDOW_KEY,
        "bar.*",
    )
