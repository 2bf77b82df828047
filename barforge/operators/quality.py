"""Checks of loaded bars: silent gaps, contradictions and later restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.schemas import BAR_VALUES

SERIES = ["source", "asset_class", "ticker", "timeframe"]
MARKET = ["source", "asset_class", "timeframe"]


def load_gaps(held: DataFrame, loaded: DataFrame) -> DataFrame:
    """Days in a loaded range without bars of a series that has bars before and after.

    ``held`` has the days with bars of each series, once each; ``loaded`` the
    ranges ``from_day..last_day``. Only days on which another series of the
    market has bars count, so weekends and holidays are no gaps; ``peers`` is the
    number of those series. Only the days between two held days are listed, never whole ranges.
    """
    trading = held.groupBy(*MARKET, "day").agg(F.count("*").alias("peers"))
    after = F.lead("day").over(Window.partitionBy(*SERIES).orderBy("day"))
    breaks = held.withColumn("next_day", after).where(F.datediff("next_day", "day") > 1)
    between = F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
    bare = breaks.select(*SERIES, F.col("day").alias("previous_day"), "next_day", F.explode(between).alias("day"))
    ranges = loaded.select(*SERIES, "from_day", "last_day").distinct().alias("r")
    in_range = F.col("g.day").between(F.col("r.from_day"), F.col("r.last_day"))
    same = [F.col(f"g.{c}") == F.col(f"r.{c}") for c in SERIES]
    gaps = bare.join(trading, [*MARKET, "day"]).alias("g").join(ranges, [*same, in_range], "left_semi")
    return gaps.select(*SERIES, "day", "previous_day", "next_day", "peers")


def contradictions(bars: DataFrame) -> DataFrame:
    """Bars that break at least one rule, with a flag per rule; a null vw or n breaks none."""

    def outside(value):
        return (F.col(value) < F.col("l")) | (F.col(value) > F.col("h"))

    rules = {
        "high_below_low": F.col("h") < F.col("l"),
        "open_outside": outside("o"),
        "close_outside": outside("c"),
        "volume_missing": (F.col("v") == 0) & (F.col("n") > 0),
        "vwap_outside": outside("vw"),
    }
    flagged = bars.withColumns({name: F.coalesce(broken, F.lit(False)) for name, broken in rules.items()})
    return flagged.where(" or ".join(rules))


def restated(bars: DataFrame) -> DataFrame:
    """Bars whose last delivery differs from their first.

    ``bars`` has the bars of each job with its range, ``run_date`` and ``bar_no``.
    Deliveries are ordered by run, then range; of a bar that one job holds
    several times the last counts.
    """
    job = ["run_date", "to_day", "from_day"]
    values = F.struct("run_date", *[c for c in BAR_VALUES if c != "t"])
    ends = bars.groupBy(*SERIES, "t").agg(
        F.size(F.collect_set(F.struct("from_day", "to_day"))).cast("long").alias("deliveries"),
        F.min_by(values, F.struct(*job, -F.col("bar_no"))).alias("first"),
        F.max_by(values, F.struct(*job, "bar_no")).alias("last"),
    )
    same = [F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")) for c in BAR_VALUES if c != "t"]
    changed = ends.where(~F.forall(F.array(*same), lambda equal: equal))
    return changed.select(
        *SERIES, "t", "deliveries",
        F.col("first.run_date").alias("first_run"), F.col("last.run_date").alias("last_run"),
        F.col("first.c").alias("first_c"), F.col("last.c").alias("last_c"),
        F.col("first.v").alias("first_v"), F.col("last.v").alias("last_v"),
        F.when(F.col("first.c") != 0, F.try_divide("last.c", "first.c")).alias("ratio"),
    )
