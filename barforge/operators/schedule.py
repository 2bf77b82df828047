"""Spread planned vendor requests over API keys.

A key may send five requests a minute, so a load ends when its busiest key is
done. All windows of a job stay on one key. Jobs are dealt to the keys in turn,
those with most windows first: the requests of any two keys then differ by at
most the windows of the largest job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.jobs import JOB_KEY

SECONDS_PER_REQUEST = 12
#: Jobs with equally many windows are numbered in so many blocks, each on its own.
BLOCKS = 1024


def schedule_requests(windows: DataFrame, key_ids: Sequence[str]) -> DataFrame:
    """Add ``key_id``, ``slot`` (the request's number on its key) and ``start_s`` to planned windows.

    Jobs are numbered within hashed blocks of each size, which start where the
    blocks before them end; only the sizes of blocks are put in one order. Slots are
    counted key by key, which is small: a key can only send 7,200 requests a day.
    """
    keys = F.array(*[F.lit(k) for k in key_ids])
    jobs = windows.groupBy(*JOB_KEY).agg(F.count("*").alias("_size"))
    jobs = jobs.withColumn("_block", F.pmod(F.xxhash64(*JOB_KEY), F.lit(BLOCKS)))
    before = Window.orderBy(F.desc("_size"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = jobs.groupBy("_size", "_block").agg(F.count("*").alias("_jobs"))
    starts = blocks.select("_size", "_block", F.coalesce(F.sum("_jobs").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_size", "_block").orderBy(*JOB_KEY)) - 1
    numbered = jobs.withColumn("_within", within).join(starts, ["_size", "_block"])
    dealt = numbered.withColumn("_turn", F.col("_start") + F.col("_within")).withColumn(
        "key_id", F.element_at(keys, (F.col("_turn") % len(key_ids) + 1).cast("int"))
    )
    queue = Window.partitionBy("key_id").orderBy("_turn", "chunk")
    slot = (F.row_number().over(queue) - 1).cast("long")
    return (
        windows.join(dealt, JOB_KEY)
        .withColumn("slot", slot)
        .withColumn("start_s", F.col("slot") * SECONDS_PER_REQUEST)
        .select(*windows.columns, "key_id", "slot", "start_s")
    )
