"""What rigs are doing, from the readings of their telemetry feed.

One well can send a large share of all readings, so nothing here sorts a whole well in one
task: readings are grouped by well and a block of time, and those close to a block's edge
are copied into the neighbouring block that needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.operators.ordered import max_before
from rigflow.operators.telemetry import MEASUREMENTS, RECORD_KEY, readings

SECOND = 1_000_000  # microseconds
HOUR = 3600 * SECOND
DAY = 24 * HOUR

PUMPING = 200  # flow in litres a minute from which a rig counts as pumping


def feed_readings(records: DataFrame) -> DataFrame:
    """Readings with a well and a device time, one for each well and time.

    Of several readings at the same time (a record sent again, or two topics), the one with
    the greatest topic, partition and offset counts. Copies of a record change nothing.
    """
    rows = readings(records, dedupe=False).where("well is not null and device_ts is not null")
    latest = rows.groupBy("well", "device_ts").agg(F.max(F.struct(*RECORD_KEY, *MEASUREMENTS)).alias("r"))
    return latest.select("well", "device_ts", "r.*")


def rig_state() -> Column:
    """drilling, tripping, idle or unknown, from the depth of hole and bit, rotation, weight and flow."""
    needed = ("depth_m", "bit_depth_m", "rpm", "wob_kkgf", "flow_in_lpm")
    unknown = F.lit(False)
    for c in needed:
        unknown = unknown | F.col(c).isNull()
    gap = F.round(F.col("depth_m") - F.col("bit_depth_m"), 6)
    pumping, rotating = F.col("flow_in_lpm") >= PUMPING, F.col("rpm") >= 10
    return (F.when(unknown, "unknown")
            .when((gap <= 1) & rotating & (F.col("wob_kkgf") >= 1) & pumping, "drilling")
            .when((gap > 30) & ~rotating & ~pumping, "tripping").otherwise("idle"))


def classified(feed: DataFrame, longest_seconds: int = 600) -> DataFrame:
    """Each reading of ``feed`` (from :func:`feed_readings`) with its ``state`` and ``lasts_us``:
    the microseconds until the well's next reading, 0 if it is more than ``longest_seconds`` away.

    The next reading matters only within ``longest_seconds``, so an hour's readings need no
    more than the first ones of the next hour.
    """
    t, longest = F.unix_micros("device_ts"), longest_seconds * SECOND
    block = lambda c: F.floor(c / F.lit(HOUR))
    rows = feed.select("*", rig_state().alias("state"), t.alias("_t")).select(
        "*", F.explode(F.array_distinct(F.array(block(F.col("_t")), block(F.col("_t") - longest)))).alias("_block"))
    until = F.lead("_t").over(Window.partitionBy("well", "_block").orderBy("_t")) - F.col("_t")
    lasts = F.when(until <= longest, until).otherwise(F.lit(0)).cast("long")
    return (rows.withColumn("lasts_us", lasts).where(F.col("_block") == block(F.col("_t")))
            .select("well", "device_ts", "state", "lasts_us", *RECORD_KEY, *MEASUREMENTS))


def trips(feed: DataFrame, longest_seconds: int = 600) -> DataFrame:
    """One row for each trip in ``feed`` (from :func:`feed_readings`): bit pulled out or run back.

    A trip is a run of tripping readings, each at most ``longest_seconds`` after the one before;
    readings of unknown state are left out first. Its steps, from one reading to the next,
    pull when the bit rises and run when it sinks; speeds are in metres a second, null
    without such steps. The reading before is found like the next one in :func:`classified`,
    and a trip's start as the latest start before each reading, so no task gets a whole well.
    """
    longest, block = longest_seconds * SECOND, lambda c: F.floor(c / F.lit(HOUR))
    rows = feed.select("well", F.unix_micros("device_ts").alias("t"), rig_state().alias("state"), "bit_depth_m", "hookload_kkgf",
                       F.round(F.col("depth_m") - F.col("bit_depth_m"), 6).alias("gap")).where("state != 'unknown'")
    rows = rows.select("*", F.explode(F.array_distinct(F.array(block(F.col("t")), block(F.col("t") + longest)))).alias("block"))
    before = F.lag(F.struct("t", "state", "bit_depth_m")).over(Window.partitionBy("well", "block").orderBy("t"))
    rows = rows.withColumn("before", before).where((F.col("block") == block(F.col("t"))) & (F.col("state") == "tripping"))
    follows = F.coalesce((F.col("before.state") == "tripping") & (F.col("t") - F.col("before.t") <= longest), F.lit(False))
    rows = rows.select("well", "t", "gap", "hookload_kkgf", F.when(~follows, F.col("t")).alias("begins"),
                       F.when(follows, F.col("before.bit_depth_m") - F.col("bit_depth_m")).alias("up"),
                       F.when(follows, (F.col("t") - F.col("before.t")) / F.lit(float(SECOND))).alias("seconds"))
    rows = max_before(rows, ["well"], "t", "begins", "begun", HOUR).withColumn("start", F.coalesce("begins", "begun"))

    up, seconds = F.col("up"), F.col("seconds")
    steps = {"pull": (up > 0, up), "run": (up < 0, -up)}
    metres = {kind: F.coalesce(F.sum(F.when(moves, m)), F.lit(0.0)) for kind, (moves, m) in steps.items()}
    speeds = [c for kind, (moves, m) in steps.items() for c in (
        F.try_divide(metres[kind], F.sum(F.when(moves, seconds))).alias(f"mean_{kind}_speed"), F.max(F.when(moves, m / seconds)).alias(f"max_{kind}_speed"))]
    return rows.groupBy("well", "start").agg(
        F.timestamp_micros(F.max("t")).alias("ended_at"), F.count("*").alias("readings"), F.max("gap").alias("off_bottom_m"),
        metres["pull"].alias("pulled_m"), metres["run"].alias("run_m"), *speeds,
        *[f("hookload_kkgf").alias(f"{name}_hookload_kkgf") for name, f in (("min", F.min), ("mean", F.avg), ("max", F.max))]).select(
        "*", F.timestamp_micros("start").alias("started_at"))


def time_per_state(states: DataFrame) -> DataFrame:
    """Readings and seconds of each well, UTC day and state; a state's time is cut at midnight."""
    t = F.unix_micros("device_ts")
    day = F.floor(t / F.lit(DAY)).cast("int")
    left = (day.cast("long") + 1) * DAY - t
    today, tomorrow = F.least(F.col("lasts_us"), left), F.greatest(F.col("lasts_us") - left, F.lit(0))
    part = lambda d, n, us: F.struct(d.alias("day"), F.lit(n).cast("long").alias("n"), us.alias("us"))
    parts = F.array(part(day, 1, today), part(day + 1, 0, tomorrow))
    rows = states.select("well", "state", F.inline(parts)).where("n > 0 or us > 0")
    return rows.groupBy("well", F.date_from_unix_date("day").alias("day"), "state").agg(
        F.sum("n").alias("readings"), (F.sum("us") / F.lit(float(SECOND))).alias("seconds"))
