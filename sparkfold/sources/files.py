"""File readers and writers. Paths are any Hadoop URI (local, hdfs://, s3a://)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Quoted text keeps line breaks, quotes, backslashes, padding and the difference of empty and NULL.
_LOSSLESS = {"multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": "\\N", "emptyValue": "",
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``. Only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True,
                      null_value: str | None = None) -> DataFrame:
    """CSV with a header line and inferred column types.

    ``null_value`` names the text that stands for NULL (for example ``\\N``)
    when empty strings must stay distinct from NULLs. Field padding and line breaks
    inside quotes are kept; a quote inside quotes is doubled.
    """
    reader = spark.read.options(**{**_LOSSLESS, "nullValue": null_value or ""})
    return reader.csv(path, header=header, inferSchema=True)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   encoding: str = "UTF-8") -> DataFrame:
    """Headerless delimited text bound to ``schema``; extra trailing fields are ignored.

    ``sep`` may be several characters (``::``). Unparsable values become NULL.
    Leading and trailing spaces of fields are kept.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("encoding", encoding).option("header", False)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_dictionary(spark: SparkSession, path: str, sep: str = "|", encoding: str = "UTF-8",
                    id_name: str = "item_id", value_name: str = "title") -> DataFrame:
    """Id-to-name dictionary from delimited text in an explicit encoding.

    Only the first two fields are used; lines without a name are skipped and
    an id listed twice keeps its greatest name.
    """
    raw = (spark.read.schema(f"{id_name} bigint, {value_name} string").options(**_LOSSLESS)
           .option("sep", sep).option("encoding", encoding).csv(path))
    return (raw.filter(F.col(id_name).isNotNull() & F.col(value_name).isNotNull())
            .groupBy(id_name).agg(F.max(value_name).alias(value_name)))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV that :func:`read_csv_inferred` reads back with ``null_value`` ``\\N``."""
    df.write.options(**_LOSSLESS).option("emptyValue", '""').option("header", True).csv(path)


def write_dictionary(df: DataFrame, path: str, sep: str = "|", encoding: str = "UTF-8",
                     mode: str = "errorifexists") -> None:
    """Write an id-to-name table as delimited text that :func:`read_dictionary` reads."""
    (df.write.mode(mode).options(**_LOSSLESS).option("sep", sep).option("encoding", encoding)
     .option("quoteAll", True).csv(path))


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder (a streaming sink folder is read through its commit log)."""
    return spark.read.parquet(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse ``label index:value ...`` rows (indices from 1) as ``label, features``."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as Parquet; ``mode`` is append, overwrite or errorifexists."""
    df.write.mode(mode).parquet(path)


def write_sorted_text(df: DataFrame, keys: Sequence[str | Column], path: str, sep: str = ",",
                      mode: str = "errorifexists", files: int | None = None) -> None:
    """Export ``df`` as text lines ordered by ``keys`` across all output files.

    The global sort range-partitions the rows, so file ``part-i`` holds
    keys before those of ``part-(i+1)``. NULL fields are written empty. Each of the
    ``files`` is sorted by one task; without a number, Spark chooses it.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    ordered = df.repartitionByRange(files, *keys).sortWithinPartitions(*keys) if files else df.orderBy(*keys)
    lines = ordered.select(F.concat_ws(sep, *fields).alias("value"))
    lines.write.mode(mode).text(path)
