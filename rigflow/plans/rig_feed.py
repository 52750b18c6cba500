"""Jobs over ``rig_feed_records``, the telemetry of rigs at work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rigflow.operators import rig_feed as feed
from rigflow.operators.telemetry import MEASUREMENTS
from rigflow.plans.telemetry import record_stream
from rigflow.session import work_dir
from rigflow.sources.tables import read_table
from rigflow.streaming import mud_alerts as mud
from rigflow.streaming.telemetry import run_bounded

TABLE = "rig_feed_records"


def rig_state_per_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and seconds that each well spends drilling, tripping or idle per UTC day.

    The classified readings, one row each with its state, are written first.
    """
    out = work_dir(spark, "rig_states")
    feed.classified(feed.feed_readings(read_table(spark, data_dir, TABLE))).write.mode("error").parquet(out)
    return feed.time_per_state(spark.read.parquet(out))


def trip_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sheet for each trip of a rig: distances, speeds and hook load."""
    sheets = feed.trips(feed.feed_readings(read_table(spark, data_dir, TABLE)))
    return sheets.select("well", "started_at", *[c for c in sheets.columns if c not in ("well", "start", "started_at")])


def mud_gain_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of mud gained or lost while pumping, from the feed read as a stream."""
    return run_mud_alerts(record_stream(spark, data_dir, TABLE), work_dir(spark, "mud_alerts"))


def run_mud_alerts(records: DataFrame, out: str) -> DataFrame:
    """Run (or resume) the alerts of a bounded stream in ``out`` and return them as they are then."""
    run_bounded(mud.watch_mud(records, f"{out}/stretches", f"{out}/checkpoint"))
    return mud.mud_alerts(records.sparkSession, f"{out}/stretches")


# Reference SQL (DuckDB dialect) over views named like the tables.


def readings_sql(table: str) -> str:
    """Typed readings with a well and a time, the greatest record of each well and time."""
    numbers = ", ".join(f"CASE WHEN json_type(j, '$.{m}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.{m}' AS DOUBLE) END AS {m}"
                        for m in MEASUREMENTS)
    return f"""
SELECT topic, "partition", "offset", j ->> '$.well' AS well, epoch_us(TRY_CAST(j ->> '$.ts' AS TIMESTAMPTZ)) AS t, {numbers}
FROM (SELECT *, TRY(decode(value)) AS j FROM {table}) WHERE json_valid(j) AND json_type(j) = 'OBJECT'
QUALIFY well IS NOT NULL AND t IS NOT NULL
    AND row_number() OVER (PARTITION BY well, t ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
"""


STATE_SQL = """CASE
  WHEN depth_m + bit_depth_m + rpm + wob_kkgf + flow_in_lpm IS NULL THEN 'unknown'
  WHEN round(depth_m - bit_depth_m, 6) <= 1 AND rpm >= 10 AND wob_kkgf >= 1 AND flow_in_lpm >= 200 THEN 'drilling'
  WHEN round(depth_m - bit_depth_m, 6) > 30 AND rpm < 10 AND flow_in_lpm < 200 THEN 'tripping'
  ELSE 'idle' END"""

RIG_STATE_PER_WELL_SQL = f"""
WITH r AS ({readings_sql(TABLE)}),
s AS (SELECT well, t, {STATE_SQL} AS state, lead(t) OVER (PARTITION BY well ORDER BY t) - t AS until FROM r),
d AS (SELECT *, t // 86400000000 AS day, CASE WHEN until <= 600000000 THEN until ELSE 0 END AS us FROM s),
p AS (
  SELECT well, state, day, 1 AS n, least(us, (day + 1) * 86400000000 - t) AS us FROM d
  UNION ALL
  SELECT well, state, day + 1, 0, us - ((day + 1) * 86400000000 - t) FROM d WHERE us > (day + 1) * 86400000000 - t)
SELECT well, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, state, CAST(sum(n) AS BIGINT) AS readings, sum(us) / 1e6 AS seconds
FROM p GROUP BY well, day, state
"""

MUD_GAIN_LOSS_ALERTS_SQL = f"""
WITH r AS ({readings_sql(TABLE)}),
c AS (
  SELECT well, t, round(pit_total_m3 - first_value(pit_total_m3) OVER (
      PARTITION BY well ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW), 6) AS change
  FROM r WHERE pit_total_m3 IS NOT NULL AND flow_in_lpm >= 200),
k AS (SELECT *, CASE WHEN change >= 2 THEN 'gain' WHEN change <= -2 THEN 'loss' ELSE '' END AS kind FROM c),
g AS (SELECT *, row_number() OVER (PARTITION BY well ORDER BY t) - row_number() OVER (PARTITION BY well, kind ORDER BY t) AS run FROM k)
SELECT well, kind, make_timestamptz(min(t)) AS started_at, make_timestamptz(max(t)) AS ended_at, count(*) AS readings,
       arg_max(change, abs(change)) AS largest_change
FROM g WHERE kind != '' GROUP BY well, kind, run
"""

TRIP_SHEETS_SQL = f"""
WITH r AS (SELECT *, {STATE_SQL} AS state FROM ({readings_sql(TABLE)}) WHERE state != 'unknown'),
p AS (SELECT *, lag(state) OVER w = 'tripping' AND t - lag(t) OVER w <= 600000000 AS follows,
             lag(bit_depth_m) OVER w - bit_depth_m AS up, (t - lag(t) OVER w) / 1e6 AS seconds
      FROM r WINDOW w AS (PARTITION BY well ORDER BY t)),
n AS (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY well ORDER BY t) AS trip FROM p WHERE state = 'tripping')
SELECT well, make_timestamptz(min(t)) AS started_at, make_timestamptz(max(t)) AS ended_at, count(*) AS readings,
       max(round(depth_m - bit_depth_m, 6)) AS off_bottom_m,
       coalesce(sum(up) FILTER (WHERE follows AND up > 0), 0) AS pulled_m, coalesce(-sum(up) FILTER (WHERE follows AND up < 0), 0) AS run_m,
       sum(up) FILTER (WHERE follows AND up > 0) / sum(seconds) FILTER (WHERE follows AND up > 0) AS mean_pull_speed,
       max(up / seconds) FILTER (WHERE follows AND up > 0) AS max_pull_speed,
       -sum(up) FILTER (WHERE follows AND up < 0) / sum(seconds) FILTER (WHERE follows AND up < 0) AS mean_run_speed,
       max(-up / seconds) FILTER (WHERE follows AND up < 0) AS max_run_speed,
       min(hookload_kkgf) AS min_hookload_kkgf, avg(hookload_kkgf) AS mean_hookload_kkgf, max(hookload_kkgf) AS max_hookload_kkgf
FROM n GROUP BY well, trip
"""
