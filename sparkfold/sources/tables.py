"""Named tables in a folder of Parquet files, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the workload's raw tables. Reading with a schema skips
# footer inference and pins the types every job relies on.
SCHEMAS = {
    "access_log": "line_id bigint, arrived_at timestamp, source_file string, value string",
    "topic_records": ("topic string, partition int, offset bigint, timestamp timestamp, "
                      "key binary, value binary"),
    "ratings": "user_id bigint, item_id bigint, rating int, rated_at bigint",
    "titles": "item_id bigint, title string, release_date string, genres string",
    "people": "id bigint, name string, age int, friends int",
    "purchases": "cust_id bigint, item_id bigint, amount_spent double",
    "readings": ("station_id string, reading_date int, measure_type string, value float, "
                 "q_flag string, obs_time string"),
    "book_lines": "line_id bigint, book_id bigint, line_no int, value string",
    "hero_links": "line_id bigint, value string",
    "hero_names": "line_id bigint, value string",
    "regression_points": "label double, features_raw double",
    "svm_samples": "sample_id bigint, label double, indices array<int>, values array<double>",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: str | None = None) -> DataFrame:
    """Read one table; a declared schema is used when the table has one."""
    declared = schema or SCHEMAS.get(name)
    reader = spark.read
    if declared:
        reader = reader.schema(declared)
    return reader.parquet(table_path(folder, name))
