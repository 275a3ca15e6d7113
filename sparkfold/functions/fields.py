"""Splitting delimited lines into typed fields and binding tables to a schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_fields(lines: DataFrame, sep: str, fields: Mapping[int, tuple[str, str]],
                 value_col: str = "value") -> DataFrame:
    """Split each line on the regex ``sep`` and cast chosen 0-based positions.

    ``fields`` maps a position to ``(name, type)``. A missing position or a
    value that does not cast gives NULL instead of failing the job.
    """
    parts = F.split(F.col(value_col), sep, -1)
    cols: list[Column] = []
    for pos, (name, dtype) in sorted(fields.items()):
        raw = F.get(parts, pos)
        cols.append((raw if dtype == "string" else raw.try_cast(dtype)).alias(name))
    return lines.select(*cols)


def conform(df: DataFrame, schema: StructType | str, lenient: bool = False) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name: reorder, drop extras, up-cast types.

    With ``lenient``, a column whose type cannot be up-cast (for example text
    that inference could not type, as in a header-only file) is converted with
    ``try_cast``, so unusable values become NULL instead of failing.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if not lenient:
        return df.to(target)
    current = dict(df.dtypes)
    cols = []
    for field in target.fields:
        c = F.col(field.name)
        if current.get(field.name) != field.dataType.simpleString():
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def name_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename columns by position."""
    return df.toDF(*names)
