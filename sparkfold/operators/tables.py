"""Whole-table operations: joins for some rows only, and what changed between two loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_where(left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """A left join that looks up only the left rows that meet ``condition``.

    All left rows stay, and repeated ones stay repeated. Those that fail the condition, or
    for which it is NULL, get NULLs without being moved, however many of them share a key.
    """
    asked = F.coalesce(condition, F.lit(False))
    found = left.filter(asked).join(right, list(keys), "left").select(*left.columns, *(c for c in right.columns if c not in keys))
    return found.unionByName(left.filter(~asked), allowMissingColumns=True)


def load_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys for which two loads hold different bags of ``value``, with both bags in ascending order.

    Returns the keys, ``change`` (added, removed or changed), ``old_values`` and
    ``new_values``. Rows that both loads have equally often cancel out before they
    move far; only the rows of changed keys are then gathered.
    """
    columns = [*keys, value]
    both = old.select(*columns, F.lit(-1).alias("_side")).unionByName(new.select(*columns, F.lit(1).alias("_side")))
    changed = both.groupBy(*columns).agg(F.sum("_side").alias("_balance")).filter("_balance != 0").select(*keys).distinct()

    def bag(side: int) -> Column:
        # NULLs are wrapped, because lists leave plain ones out.
        held = F.sort_array(F.collect_list(F.when(F.col("_side") == side, F.struct(value))))
        return F.transform(held, lambda x: x[value])

    matched = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    rows = both.alias("a").join(changed.alias("b"), matched, "left_semi")
    bags = rows.groupBy(*keys).agg(bag(-1).alias("old_values"), bag(1).alias("new_values"))
    change = F.when(F.size("old_values") == 0, "added").when(F.size("new_values") == 0, "removed").otherwise("changed")
    return bags.select(*keys, change.alias("change"), "old_values", "new_values")
