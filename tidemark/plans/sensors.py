"""Jobs over temperature readings (``sensor_readings``).

Redelivered copies share ``seq``; readings with a null temperature are ignored by
the alert jobs. Glitch values such as 999.9 are ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.timers import rising_alerts
from tidemark.operators.windows import with_window
from tidemark.sources.tables import distinct_rows, read_table


def readings(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rows(read_table(spark, root, "sensor_readings"))


def alerts(spark: SparkSession, root: str, horizon_ms: int = 1000) -> DataFrame:
    rows = readings(spark, root).where(F.col("temperature").isNotNull())
    return rising_alerts(rows, key="sensor_id", ts="ts", order="seq", value="temperature",
                         horizon_ms=horizon_ms)


def sensor_rising_alert(spark: SparkSession, root: str) -> DataFrame:
    """An alert each time a sensor rises and then does not fall for one second."""
    return alerts(spark, root)


def rising_alerts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rising-temperature alerts per sensor and UTC day of the alert."""
    return (alerts(spark, root).groupBy("sensor_id", F.date_from_unix_date(F.floor(F.unix_seconds("alert_ts") / 86_400).cast("int")).alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def sensor_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and one-minute window: readings, readings with a temperature, and
    the minimum, maximum and mean temperature."""
    df = with_window(readings(spark, root).select("sensor_id", "ts", "temperature"), "ts", "1 minute")
    t = F.col("temperature")
    return df.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.count(t).alias("n_temp"), F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"), F.avg(t).alias("mean_temp"))


SENSOR_WINDOW_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, make_timestamp(epoch_us(ts) // 60000000 * 60000000) AS window_start,
       make_timestamp(epoch_us(ts) // 60000000 * 60000000 + 60000000) AS window_end,
       count(*) AS n, count(temperature) AS n_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM d GROUP BY ALL"""
