"""Weather-station temperature extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.numbers import tenths_celsius_to_fahrenheit
from sparkfold.operators.timeline import moving_sums
from sparkfold.sources.tables import read_table

# The leading columns of the readings table; later columns are not read.
READINGS_PREFIX_SCHEMA = "station_id string, reading_date int, measure_type string, value float"
MISSING_VALUE = -9999


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings bound to a schema that names only the leading columns."""
    return spark.read.schema(READINGS_PREFIX_SCHEMA).parquet(f"{folder}/readings.parquet")


def _usable(measure: str):
    return ((F.col("measure_type") == measure) & F.col("value").isNotNull()
            & (F.col("value") != F.lit(MISSING_VALUE)))


def station_extremes(readings: DataFrame, keys: list) -> DataFrame:
    """Lowest TMIN and highest TMAX per ``keys`` in one pass, converted after aggregating."""
    return readings.groupBy(*keys).agg(
        tenths_celsius_to_fahrenheit(F.min(F.when(_usable("TMIN"), F.col("value")))).alias("min_f"),
        tenths_celsius_to_fahrenheit(F.max(F.when(_usable("TMAX"), F.col("value")))).alias("max_f"))


def extreme_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the coldest minimum and hottest maximum in Fahrenheit."""
    return station_extremes(read_readings(spark, folder), ["station_id"])


def monthly_station_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and yyyymm month, extremes and days with a usable reading."""
    r = read_readings(spark, folder).withColumn("month", F.floor(F.col("reading_date") / 100).cast("int"))
    usable_day = F.when(_usable("TMIN") | _usable("TMAX"), F.col("reading_date"))
    return r.groupBy("station_id", "month").agg(
        tenths_celsius_to_fahrenheit(F.min(F.when(_usable("TMIN"), F.col("value")))).alias("min_f"),
        tenths_celsius_to_fahrenheit(F.max(F.when(_usable("TMAX"), F.col("value")))).alias("max_f"),
        F.count_distinct(usable_day).alias("n_days"))


def repair_temperatures(readings: DataFrame) -> DataFrame:
    """Daily minima and maxima in Fahrenheit, bad ones replaced by their station's monthly mean.

    A reading is bad if it is missing, not a number or flagged. ``month_mean_f`` is the
    mean of the good readings of the same station, type and month, given for bad ones
    only; without any good one both figures are NULL. Repeated rows count once.
    """
    daily = (readings.filter(F.col("measure_type").isin("TMIN", "TMAX"))
             .select("station_id", "reading_date", "measure_type", F.col("value").cast("double").alias("value"), "q_flag").distinct())
    good = F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull()
    own = F.when(good, F.col("value"))
    month = Window.partitionBy("station_id", "measure_type", F.expr("reading_date div 100"))

    def fahrenheit(tenths):
        return tenths * 0.1 * 9 / 5 + 32

    return (daily.withColumn("_own", own).withColumn("_mean", F.avg("_own").over(month))
            .select("station_id", "reading_date", "measure_type", fahrenheit(F.coalesce("_own", "_mean")).alias("temp_f"),
                    F.when(F.col("_own").isNull(), fahrenheit(F.col("_mean"))).alias("month_mean_f")))


def repair_station_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`repair_temperatures` over the whole readings table."""
    return repair_temperatures(read_table(spark, folder, "readings"))


def good_readings(readings: DataFrame, measures: list[str]) -> DataFrame:
    """``station_id, measure_type, reading_date, day, own`` of readings on real dates.

    ``own`` is the value, or NULL if it is missing, not a number or flagged. Repeated rows count once.
    """
    good = F.col("value").isNotNull() & ~F.isnan("value") & (F.col("value") != MISSING_VALUE) & F.col("q_flag").isNull()
    day = F.try_to_timestamp(F.col("reading_date").cast("string"), F.lit("yyyyMMdd")).cast("date")
    rows = readings.filter(F.col("measure_type").isin(measures)).select("station_id", "measure_type", "reading_date", "value", "q_flag").distinct()
    return rows.select("station_id", "measure_type", "reading_date", day.alias("day"),
                       F.when(good, F.col("value").cast("double")).alias("own")).filter("day IS NOT NULL")


def station_weekly_means(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Moving mean of each station's daily minima and maxima over ``days`` calendar days, in Fahrenheit."""
    keys = ["station_id", "measure_type"]
    daily = good_readings(read_table(spark, folder, "readings"), ["TMIN", "TMAX"]).groupBy(*keys, "reading_date", "day").agg(
        F.sum("own").alias("_sum"), F.count("own").alias("_n"))
    moved = moving_sums(daily.withColumn("_day", F.unix_date("day")), keys, "_day", days - 1, ["_sum", "_n"])
    return moved.select(*keys, "reading_date", (F.try_divide("_sum", "_n") * 0.1 * 9 / 5 + 32).alias("mean_f"), F.col("_n").cast("int").alias("n_days"))


def warm_spells(spark: SparkSession, folder: str, min_days: int = 5) -> DataFrame:
    """Runs of ``min_days`` or more days that are warmer than the station's usual maximum of their month.

    A station has at most one row a day, so its days fit one task.
    """
    good = (good_readings(read_table(spark, folder, "readings"), ["TMAX"]).filter("own IS NOT NULL")
            .select("station_id", "day", "own"))
    usual = F.avg("own").over(Window.partitionBy("station_id", F.month("day")))
    warm = (good.withColumn("_usual", usual).filter(F.round("own", 6) > F.round("_usual", 6))
            .groupBy("station_id", "day").agg(F.max("own").alias("own")))
    # Consecutive days keep the same distance to their number.
    run = F.unix_date("day") - F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    spells = warm.withColumn("_run", run).groupBy("station_id", "_run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("n_days"), F.max("own").alias("_max"))
    return spells.filter(F.col("n_days") >= min_days).select("station_id", "start_date", "end_date", "n_days", tenths_celsius_to_fahrenheit("_max").alias("max_f"))


_F = "round(CAST({v} AS DECIMAL(20,4)) * 0.18 + 32, 2)::DOUBLE"

EXTREME_TEMPERATURES_SQL = f"""
SELECT station_id,
  {_F.format(v="min(value) FILTER (WHERE measure_type = 'TMIN' AND value IS NOT NULL AND value <> -9999)")} AS min_f,
  {_F.format(v="max(value) FILTER (WHERE measure_type = 'TMAX' AND value IS NOT NULL AND value <> -9999)")} AS max_f
FROM readings GROUP BY station_id
"""

MONTHLY_STATION_EXTREMES_SQL = f"""
SELECT station_id, (reading_date // 100)::INTEGER AS month,
  {_F.format(v="min(value) FILTER (WHERE measure_type = 'TMIN' AND value IS NOT NULL AND value <> -9999)")} AS min_f,
  {_F.format(v="max(value) FILTER (WHERE measure_type = 'TMAX' AND value IS NOT NULL AND value <> -9999)")} AS max_f,
  count(DISTINCT reading_date) FILTER (WHERE measure_type IN ('TMIN', 'TMAX') AND value IS NOT NULL AND value <> -9999)::BIGINT AS n_days
FROM readings GROUP BY 1, 2
"""

REPAIR_STATION_TEMPERATURES_SQL = """
WITH d AS (
  SELECT DISTINCT station_id, reading_date, measure_type, value::DOUBLE AS value, q_flag FROM readings WHERE measure_type IN ('TMIN', 'TMAX')
), o AS (
  SELECT *, CASE WHEN value <> -9999 AND NOT isnan(value) AND q_flag IS NULL THEN value END AS own FROM d
), m AS (
  SELECT *, avg(own) OVER (PARTITION BY station_id, measure_type, reading_date // 100) AS mean FROM o
)
SELECT station_id, reading_date, measure_type, coalesce(own, mean) * 0.1::DOUBLE * 9 / 5 + 32 AS temp_f,
       CASE WHEN own IS NULL THEN mean * 0.1::DOUBLE * 9 / 5 + 32 END AS month_mean_f
FROM m
"""

_GOOD_SQL = """
WITH d AS (SELECT DISTINCT station_id, measure_type, reading_date, value, q_flag FROM readings),
g AS (
  SELECT station_id, measure_type, reading_date, try_strptime(reading_date::VARCHAR, '%Y%m%d')::DATE AS day,
         CASE WHEN value <> -9999 AND NOT isnan(value) AND q_flag IS NULL THEN value::DOUBLE END AS own FROM d
)
"""

STATION_WEEKLY_MEANS_SQL = _GOOD_SQL + """
SELECT station_id, measure_type, reading_date, avg(own) OVER w * 0.1::DOUBLE * 9 / 5 + 32 AS mean_f, (count(own) OVER w)::INTEGER AS n_days
FROM g WHERE measure_type IN ('TMIN', 'TMAX') AND day IS NOT NULL
WINDOW w AS (PARTITION BY station_id, measure_type ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

WARM_SPELLS_SQL = _GOOD_SQL + f"""
, u AS (SELECT *, avg(own) OVER (PARTITION BY station_id, month(day)) AS usual FROM g WHERE measure_type = 'TMAX' AND day IS NOT NULL AND own IS NOT NULL),
r AS (SELECT *, day - row_number() OVER (PARTITION BY station_id ORDER BY day)::INTEGER AS run FROM u WHERE round(own, 6) > round(usual, 6))
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*)::INTEGER AS n_days, {_F.format(v="max(own)")} AS max_f
FROM r GROUP BY station_id, run HAVING count(*) >= 5
"""
