"""Incremental loading: plan missing ranges, match landed responses, write bars, advance progress.

A daily cycle is: resolve targets -> join progress -> pending ranges -> request
windows -> the final landed attempt of each window -> job outcomes -> bars of
successful jobs written (whole instrument-days replaced) -> progress advanced
only after that write -> run report. Each day starts from the progress that the
latest earlier day saved under the same ``out``; only the first imports the landed
snapshot. Rerunning a day therefore plans, writes and saves the same again.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.timebuckets import day_end_ms, day_start_ms
from barforge.operators import jobs, progress as prog, reports, schedule
from barforge.operators.bars import distinct_bars
from barforge.plans import universe
from barforge.plans.defaults import API_KEYS, AS_OF, BACKFILL_YEARS, BROKEN_AT, TIMEFRAME
from barforge.schemas import BAR_VALUES, PROGRESS
from barforge.sinks.bar_store import read_store, upsert_bars
from barforge.sources import responses as rsp
from barforge.sources.tables import read_table
from barforge.workspace import job_dir, stored, written_tables

WINDOW_COLUMNS = [*jobs.JOB_KEY, "chunk", "from_ms", "to_ms"]
LOAD_COLUMNS = [*jobs.JOB_KEY, "ok", "date_range", "bars", "reason", "key_id", "last_day"]
STORED_BAR_COLUMNS = ["source", "asset_class", "ticker", "timeframe", *BAR_VALUES]


def written_targets(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Resolve the targets once and read them back from their table (a lineage cut)."""
    return universe.resolve_targets(spark, data_dir, out=f"{out}/universe")


def write_progress(progress: DataFrame, path: str) -> DataFrame:
    """Write a progress snapshot and read it back."""
    progress.select(*prog.PROGRESS_COLUMNS).write.mode("overwrite").parquet(path)
    return progress.sparkSession.read.schema(PROGRESS).parquet(path)


def imported_progress(spark: SparkSession, data_dir: str, timeframe: str = TIMEFRAME) -> DataFrame:
    return prog.import_progress(read_table(spark, data_dir, "progress_files"), timeframe)


def saved_progress(spark: SparkSession, out: str, as_of: date, timeframe: str) -> DataFrame | None:
    """Progress that the latest day before ``as_of`` saved under ``out``, if there was one."""
    folder = f"{out}/progress/{timeframe}"
    earlier = [day for day in written_tables(spark, folder) if day < as_of.isoformat()]
    return spark.read.schema(PROGRESS).parquet(f"{folder}/{max(earlier)}") if earlier else None


def import_progress(spark: SparkSession, data_dir: str, timeframe: str = TIMEFRAME) -> DataFrame:
    """Progress rows of the latest progress snapshot; a corrupt latest snapshot fails the job."""
    return imported_progress(spark, data_dir, timeframe)


def seed_progress(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME, out: str | None = None,
) -> DataFrame:
    """Seed entries for targets without progress so their first load backfills; writes the seeded table."""
    out = out or job_dir(spark, "seed_progress", data_dir)
    entries = imported_progress(spark, data_dir, timeframe)
    seeded = prog.seed_progress(written_targets(spark, data_dir, out), entries, as_of, backfill_years, timeframe)
    table = entries.unionByName(seeded.withColumn("legacy", F.lit(False)))
    write_progress(table, f"{out}/progress")
    return spark.read.schema(PROGRESS).parquet(f"{out}/progress").where(
        F.col("last_day") == F.lit(prog.backfill_start(as_of, backfill_years) - timedelta(days=1))
    ).join(seeded.select(*prog.TARGET_KEY), prog.TARGET_KEY, "left_semi").select(
        *prog.TARGET_KEY, "timeframe", "last_day"
    )


def pending(spark: SparkSession, data_dir: str, out: str, as_of: date, backfill_years: int, timeframe: str) -> DataFrame:
    entries = imported_progress(spark, data_dir, timeframe)
    return prog.pending_ranges(written_targets(spark, data_dir, out), entries, as_of, backfill_years, timeframe)


def pending_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME,
) -> DataFrame:
    """Each target's missing date range up to yesterday (or its full backfill)."""
    out = job_dir(spark, "pending_ranges", data_dir)
    return pending(spark, data_dir, out, as_of, backfill_years, timeframe).select(
        *prog.TARGET_KEY, "timeframe", "from_day", "to_day", "backfill"
    )


def split_ranges(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = "1min",
) -> DataFrame:
    """Request windows sized under the vendor's bar cap, for 1-minute pending ranges."""
    out = job_dir(spark, "split_ranges", data_dir)
    ranges = pending(spark, data_dir, out, as_of, backfill_years, timeframe)
    return prog.split_ranges(ranges, timeframe).select(
        *jobs.JOB_KEY, "chunk", "window_from", "window_to", "from_ms", "to_ms"
    )


def plan(
    spark: SparkSession, data_dir: str, out: str, as_of: date, backfill_years: int, timeframe: str,
    progress: DataFrame | None = None,
) -> DataFrame:
    """Windows of one day's plan, written with the seeded progress entries; returns the windows table.

    Starts from ``progress``, or from the landed snapshot without one.
    """
    targets = written_targets(spark, data_dir, out)
    entries = progress or imported_progress(spark, data_dir, timeframe)
    seeded = prog.seed_progress(targets, entries, as_of, backfill_years, timeframe)
    write_progress(entries.unionByName(seeded.withColumn("legacy", F.lit(False))), f"{out}/seeded_progress")
    ranges = prog.pending_ranges(targets, entries, as_of, backfill_years, timeframe)
    windows = prog.split_ranges(ranges, timeframe).select(*WINDOW_COLUMNS)
    windows.write.mode("overwrite").parquet(f"{out}/windows")
    return spark.read.parquet(f"{out}/windows")


def plan_windows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME,
) -> DataFrame:
    """One day's request windows for the hourly timeframe."""
    out = job_dir(spark, f"plan_windows_{timeframe}", data_dir)
    return plan(spark, data_dir, out, as_of, backfill_years, timeframe)


def schedule_requests(
    spark: SparkSession, data_dir: str, timeframe: str = "5min", key_ids: tuple[str, ...] = API_KEYS,
) -> DataFrame:
    """One day's request windows with the API key that sends each, and when."""
    return schedule.schedule_requests(plan_windows(spark, data_dir, timeframe=timeframe), key_ids)


def plan_windows_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's request windows for the default 5-minute timeframe (173-day windows)."""
    return plan_windows(spark, data_dir, timeframe="5min")


def progress_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME, out: str | None = None,
) -> DataFrame:
    """Migrate the progress document into a progress table, one row per target with its origin.

    Entries of symbols that are no longer targets are carried into the new
    snapshot unchanged.
    """
    out = out or job_dir(spark, "progress_migration", data_dir)
    targets = written_targets(spark, data_dir, out)
    entries = imported_progress(spark, data_dir, timeframe)
    seed_day = prog.backfill_start(as_of, backfill_years) - timedelta(days=1)
    per_target = prog.entries_for_targets(targets, entries).select(
        *prog.TARGET_KEY,
        F.lit(timeframe).alias("timeframe"),
        F.coalesce("last_day", F.lit(seed_day)).alias("last_day"),
        F.coalesce("origin", F.lit("seeded")).alias("origin"),
    )
    seeded = per_target.where(F.col("origin") == "seeded").select(
        *prog.TARGET_KEY, "timeframe", F.lit(False).alias("legacy"), "last_day"
    )
    write_progress(entries.unionByName(seeded), f"{out}/progress")
    return per_target


def recorded_for(spark: SparkSession, data_dir: str, windows: DataFrame) -> DataFrame:
    """Landed responses of the given windows."""
    landed = read_table(spark, data_dir, "bar_responses")
    return landed.join(windows.select(*jobs.WINDOW_KEY), jobs.WINDOW_KEY, "left_semi")


def judged_attempts(spark: SparkSession, data_dir: str, run_date: date | None = None) -> DataFrame:
    """Final attempts of landed windows, judged per job; only of jobs that ``run_date`` landed, when given."""
    landed = read_table(spark, data_dir, "bar_responses")
    if run_date is not None:
        landed = jobs.landed_in_run(landed, run_date, job_dir(spark, "run_jobs", data_dir))
    ranked = jobs.rank_attempts(rsp.classify(landed))
    return jobs.judge_windows(ranked.where(F.col("final")))


def replay_responses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME,
) -> DataFrame:
    """The final landed attempt of each planned window, in place of fetching it again."""
    out = job_dir(spark, "replay_responses", data_dir)
    windows = plan(spark, data_dir, out, as_of, backfill_years, timeframe)
    ranked = jobs.rank_attempts(recorded_for(spark, data_dir, windows).withColumn("bars", F.lit(None)))
    finals = ranked.where("final").select(*jobs.WINDOW_KEY, "response_id", "attempts", "http_status", "body")
    joined = windows.join(finals, jobs.WINDOW_KEY, "left")
    return joined.select(
        *WINDOW_COLUMNS,
        "response_id",
        F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        "http_status",
        "body",
    )


def load_cycle(
    spark: SparkSession,
    windows: DataFrame,
    judged: DataFrame,
    progress: DataFrame,
    out: str,
    label: str,
) -> tuple[DataFrame, DataFrame]:
    """Judge the planned jobs, write their bars, then advance and write progress.

    Returns (outcomes, new progress). Bars go to ``out/bars`` (instrument-days
    replaced), outcomes to ``out/outcomes/{label}``, the run report to
    ``out/reports/{label}`` and the progress snapshot to ``out/progress/{label}``.
    """
    planned_jobs = windows.select(*jobs.JOB_KEY).distinct()
    mine = judged.join(planned_jobs, jobs.JOB_KEY, "left_semi")
    outcomes = jobs.planned_outcomes(planned_jobs, mine)
    outcome_path = f"{out}/outcomes/{label}"
    outcomes.write.mode("overwrite").parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    ok_jobs = outcomes.where(F.col("ok")).select(*jobs.JOB_KEY)
    new_bars = jobs.assembled_bars(mine).join(ok_jobs, jobs.JOB_KEY, "left_semi").select(*STORED_BAR_COLUMNS)
    upsert_bars(spark, new_bars, f"{out}/bars")
    # Progress moves only now that the bars of every successful job are committed.
    advanced = write_progress(prog.advance_progress(progress, outcomes), f"{out}/progress/{label}")
    reports.run_report(outcomes).write.mode("overwrite").json(f"{out}/reports/{label}")
    return outcomes, advanced


def daily_load_responses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME, out: str | None = None,
) -> DataFrame:
    """One daily load cycle over landed vendor responses; returns one outcome per planned job.

    Responses of planned windows that are not kept are written to a quarantine
    table as they landed, with their disposition and reason.
    """
    out = out or job_dir(spark, "daily_load_responses", data_dir)
    label = f"{timeframe}/{as_of.isoformat()}"
    progress = saved_progress(spark, out, as_of, timeframe) or imported_progress(spark, data_dir, timeframe)
    windows = plan(spark, data_dir, out, as_of, backfill_years, timeframe, progress)
    recorded = recorded_for(spark, data_dir, windows)
    classified = rsp.classify(recorded)
    refused = classified.where(F.col("disposition") != rsp.KEEP).select("response_id", "disposition", "reason").distinct()
    recorded.join(refused, "response_id").write.mode("overwrite").parquet(f"{out}/quarantine/{label}")
    ranked = jobs.rank_attempts(classified)
    judged = stored(jobs.judge_windows(ranked.where(F.col("final"))), f"{out}/judged")
    outcomes, _ = load_cycle(spark, windows, judged, progress, out, label)
    return outcomes.select(*LOAD_COLUMNS)


def load_run(
    spark: SparkSession, windows: DataFrame, recorded: DataFrame, progress: DataFrame, out: str, run: int
) -> DataFrame:
    """Run number ``run`` of a load: request what no earlier run finished, and save the jobs that are done.

    ``recorded`` answers the requests. Answers go to ``out/requests/run=N`` with
    their decoded bars; a window is finished once its final attempt was kept or
    skipped. Jobs saved by an earlier run are left alone. Returns the progress
    after the run; a run that is repeated starts from the same and saves the same.
    """
    finals = None
    if run > 1:
        earlier = spark.read.parquet(f"{out}/requests").where(F.col("run") < run)
        finals = earlier.where(F.col("disposition").isin(rsp.KEEP, rsp.SKIP))
        recorded = recorded.join(finals.select(*jobs.WINDOW_KEY), jobs.WINDOW_KEY, "left_anti")
    answered = jobs.rank_attempts(rsp.classify(recorded)).where("final").drop("final", "unique_row", "attempts")
    answered = stored(answered, f"{out}/requests/run={run}").withColumn("run", F.lit(run))
    judged = jobs.judge_windows(finals.unionByName(answered) if finals is not None else answered)
    open_windows = windows
    if run > 1:
        saved = saved_jobs(spark, out).where(F.col("run") < run)
        open_windows = windows.join(saved, jobs.JOB_KEY, "left_anti")
    _, advanced = load_cycle(spark, open_windows, judged, progress, out, f"run={run}")
    return advanced


def saved_jobs(spark: SparkSession, out: str) -> DataFrame:
    """Jobs whose bars a run of the load has saved, and which ``run`` it was."""
    return spark.read.parquet(f"{out}/outcomes").where("ok").select(*jobs.JOB_KEY, "run")


def resume_broken_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, broken_at: datetime = BROKEN_AT,
    backfill_years: int = BACKFILL_YEARS, timeframe: str = TIMEFRAME, out: str | None = None,
) -> DataFrame:
    """Resume a load that broke off while fetching: only requests that it had not finished are sent.

    Recorded responses stand in for the vendor. The first run receives those of
    first windows until ``broken_at``. One row per planned window: the run that
    finished it, the response it is judged by, and the run that saved its job.
    """
    out = out or job_dir(spark, "resume_broken_load", data_dir)
    progress = imported_progress(spark, data_dir, timeframe)
    windows = plan(spark, data_dir, out, as_of, backfill_years, timeframe, progress)
    recorded = recorded_for(spark, data_dir, windows)
    until_broken = recorded.where((F.col("chunk") == 0) & (F.col("fetched_at") < F.lit(broken_at)))
    progress = load_run(spark, windows, until_broken, progress, out, 1)
    load_run(spark, windows, recorded, progress, out, 2)
    requests = spark.read.parquet(f"{out}/requests")
    finished_first = requests.where((F.col("run") == 1) & F.col("disposition").isin(rsp.KEEP, rsp.SKIP))
    judged_by = finished_first.unionByName(requests.where("run = 2")).select(*jobs.WINDOW_KEY, "run", "response_id")
    saved = saved_jobs(spark, out).withColumnRenamed("run", "saved_run")
    return windows.join(judged_by, jobs.WINDOW_KEY, "left").join(saved, jobs.JOB_KEY, "left").select(
        *WINDOW_COLUMNS, F.coalesce("run", F.lit(2)).alias("run"), "response_id", "saved_run"
    )


def load_minute_cycle(
    spark: SparkSession, data_dir: str, targets: DataFrame, progress: DataFrame, out: str,
    as_of: date, backfill_years: int, timeframe: str,
) -> tuple[DataFrame, DataFrame]:
    """Load the pending ranges of ``targets`` from the vendor's 1-minute bar table.

    Returns (outcomes, new progress), written like those of ``load_cycle``. The
    ranges select bars by an equi-join on the instrument and a range condition
    on t; static bounds on t (the earliest and latest planned day) let the
    Parquet scan skip row groups outside every range.
    """
    label = f"{timeframe}/{as_of.isoformat()}"
    ranges = prog.pending_ranges(targets, progress, as_of, backfill_years, timeframe).select(
        *prog.TARGET_KEY, "timeframe", "from_day", "to_day",
        day_start_ms(F.col("from_day")).alias("lo"), day_end_ms(F.col("to_day")).alias("hi"),
    )
    ranges.write.mode("overwrite").parquet(f"{out}/ranges")
    ranges = spark.read.parquet(f"{out}/ranges")
    bounds = ranges.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    minute = read_table(spark, data_dir, "minute_bars")
    if bounds["lo"] is not None:
        minute = minute.where(F.col("t").between(bounds["lo"], bounds["hi"]))
    matched = distinct_bars(minute.join(ranges, prog.TARGET_KEY).where(F.col("t").between(F.col("lo"), F.col("hi"))))
    matched.select(*STORED_BAR_COLUMNS).write.mode("overwrite").parquet(f"{out}/loaded")
    loaded = spark.read.parquet(f"{out}/loaded")
    counts = loaded.groupBy(*prog.TARGET_KEY).agg(F.count(F.lit(1)).alias("n"))
    outcomes = ranges.join(counts, prog.TARGET_KEY, "left").select(
        *prog.TARGET_KEY, "timeframe", "from_day", "to_day",
        (F.coalesce("n", F.lit(0)) > 0).alias("ok"),
        F.coalesce("n", F.lit(0)).cast("long").alias("bars"),
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit("no data")).alias("reason"),
        F.concat_ws("..", F.date_format("from_day", "yyyy-MM-dd"), F.date_format("to_day", "yyyy-MM-dd")).alias("date_range"),
        F.when(F.coalesce("n", F.lit(0)) > 0, F.col("to_day")).alias("last_day"),
    )
    outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/{label}")
    outcomes = spark.read.parquet(f"{out}/outcomes/{label}")
    upsert_bars(spark, loaded, f"{out}/bars")
    advanced = write_progress(prog.advance_progress(progress, outcomes), f"{out}/progress/{label}")
    reports.run_report(outcomes).write.mode("overwrite").json(f"{out}/reports/{label}")
    return outcomes, advanced


def daily_load_minute_bars(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = "1min", out: str | None = None,
) -> DataFrame:
    """One daily load cycle from the vendor's 1-minute bar table; returns the bars loaded."""
    out = out or job_dir(spark, "daily_load_minute_bars", data_dir)
    progress = saved_progress(spark, out, as_of, timeframe) or imported_progress(spark, data_dir, timeframe)
    targets = written_targets(spark, data_dir, out)
    outcomes, _ = load_minute_cycle(spark, data_dir, targets, progress, out, as_of, backfill_years, timeframe)
    spans = outcomes.select(
        *prog.TARGET_KEY, day_start_ms(F.col("from_day")).alias("lo"), day_end_ms(F.col("to_day")).alias("hi")
    )
    store = read_store(spark, f"{out}/bars").where(F.col("timeframe") == timeframe)
    return store.join(spans, prog.TARGET_KEY).where(F.col("t").between(F.col("lo"), F.col("hi"))).select(
        *STORED_BAR_COLUMNS
    )


def load_after_config_edit(
    spark: SparkSession, data_dir: str, first: date = date(2025, 12, 16), second: date = AS_OF,
    backfill_years: int = BACKFILL_YEARS, timeframe: str = "1min", out: str | None = None,
) -> DataFrame:
    """Two loads of a new installation with an edit of the configuration between them.

    The first uses each class's earliest enabled entry, the second its latest.
    Instruments that both name continue from the progress that the first load
    saved; new ones are backfilled, and dropped ones keep what they have.
    """
    out = out or job_dir(spark, "load_after_config_edit", data_dir)
    configs = read_table(spark, data_dir, "asset_configs")
    earliest = configs.where("enabled").groupBy("asset_class").agg(F.min("pos").alias("pos"))
    before_edit = configs.join(earliest, ["asset_class", "pos"], "left_semi")
    runs = []
    for as_of, entries in ((first, before_edit), (second, configs)):
        found, _ = universe.targets(spark, data_dir, configs=entries)
        found.write.mode("overwrite").parquet(f"{out}/targets/{as_of.isoformat()}")
        targets = spark.read.parquet(f"{out}/targets/{as_of.isoformat()}")
        progress = saved_progress(spark, out, as_of, timeframe) or spark.createDataFrame([], PROGRESS)
        outcomes, advanced = load_minute_cycle(spark, data_dir, targets, progress, out, as_of, backfill_years, timeframe)
        after = advanced.select(*prog.TARGET_KEY, "last_day")
        runs.append(
            outcomes.drop("last_day").join(after, prog.TARGET_KEY, "left").select(
                F.lit(as_of).alias("as_of"), *prog.TARGET_KEY, "from_day", "to_day", "ok", "bars", "last_day"
            )
        )
    return runs[0].unionByName(runs[1])


def replay_daily_cycles(
    spark: SparkSession, data_dir: str, first: date = date(2025, 12, 11), last: date = AS_OF,
    start_file_id: int = 1, backfill_years: int = BACKFILL_YEARS, timeframe: str = TIMEFRAME,
    out: str | None = None,
) -> DataFrame:
    """Catch up after downtime: run the daily cycle for each missed day in order.

    Each cycle starts from the progress snapshot the previous cycle wrote. All
    landed responses are decoded and judged once; each cycle then only plans
    its jobs and joins them to the judged windows.
    """
    out = out or job_dir(spark, "replay_daily_cycles", data_dir)
    files = read_table(spark, data_dir, "progress_files").where(F.col("file_id") == start_file_id)
    progress = write_progress(prog.parse_entries(prog.snapshot_entries(files), timeframe), f"{out}/progress/{timeframe}/start")
    targets = written_targets(spark, data_dir, out)
    judged = stored(judged_attempts(spark, data_dir), f"{out}/judged", "to_day")
    rows = []
    day = first
    while day <= last:
        label = f"{timeframe}/{day.isoformat()}"
        ranges = prog.pending_ranges(targets, progress, day, backfill_years, timeframe)
        windows = prog.split_ranges(ranges, timeframe).select(*WINDOW_COLUMNS)
        ending = judged.where(F.col("to_day") == F.lit(day - timedelta(days=1)))  # as all ranges of this day do
        outcomes, progress = load_cycle(spark, windows, ending, progress, out, label)
        after = prog.entries_for_targets(targets, progress).select(*prog.TARGET_KEY, F.col("last_day").alias("last_day_after"))
        rows.append(
            outcomes.join(after, prog.TARGET_KEY, "left").select(
                F.lit(day).alias("as_of"), *prog.TARGET_KEY, "from_day", "to_day", "ok", "bars", "last_day_after"
            )
        )
        day += timedelta(days=1)
    result = rows[0]
    for more in rows[1:]:
        result = result.unionByName(more)
    result.write.mode("overwrite").parquet(f"{out}/cycles")
    return spark.read.parquet(f"{out}/cycles")


def advance_progress(spark: SparkSession, data_dir: str, timeframe: str = TIMEFRAME, out: str | None = None) -> DataFrame:
    """Advance progress with every successful landed job; bars are written first, then the snapshot."""
    out = out or job_dir(spark, "advance_progress", data_dir)
    judged = stored(judged_attempts(spark, data_dir), f"{out}/judged")
    outcomes = jobs.job_outcomes(judged)
    ok_jobs = outcomes.where(F.col("ok")).select(*jobs.JOB_KEY)
    upsert_bars(spark, jobs.assembled_bars(judged).join(ok_jobs, jobs.JOB_KEY, "left_semi").select(*STORED_BAR_COLUMNS), f"{out}/bars")
    current = imported_progress(spark, data_dir, timeframe)
    return write_progress(prog.advance_progress(current, outcomes), f"{out}/progress")


def fetch_responses(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, backfill_years: int = BACKFILL_YEARS,
    timeframe: str = TIMEFRAME, key_ids: tuple[str, ...] = API_KEYS,
    transport=None, out: str | None = None,
) -> DataFrame:
    """Request every planned window from the vendor and land each attempt.

    ``transport`` performs the HTTP request; without one the offline transport
    is used, which lands a transport error per attempt. A day that is run again
    with the same ``out`` only sends requests that have no answer there.
    """
    from barforge.sources import fetch

    out = out or job_dir(spark, "fetch_responses", data_dir)
    windows = plan(spark, data_dir, out, as_of, backfill_years, timeframe)
    landing = f"{out}/landed/{timeframe}/{as_of.isoformat()}"
    return fetch.fetch_windows(windows, as_of, key_ids, landing, transport or fetch.offline_transport)
