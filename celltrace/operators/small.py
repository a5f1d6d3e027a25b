"""Joins with a small side, which is broadcast only after a check of its size, and with very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint `df` for broadcast when it has at most `max_rows` rows.

    Meant for metadata tables (dictionary, pivot rules, catalogs) whose size does
    not grow with the documents. A larger table is returned unhinted, so the
    optimizer falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def rows_of(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows of `df` whose `column`, as text, is one of the few `values` (a column of distinct texts)."""
    (value,) = values.columns
    wanted = values.select(F.col(value).alias("_wanted"))
    return df.join(F.broadcast(wanted), F.col(f"`{column}`").cast("string") == F.col("_wanted"), "left_semi")


def splittable(grouped: DataFrame, key: str) -> DataFrame:
    """`grouped`, an aggregate, for a join on its grouping keys in which the other side may hold one key very often.

    Spark would join such an aggregate where it was grouped, and then cannot divide a partition in which
    one key fills most rows. Hiding the text column `key` from the planner makes it shuffle the (reduced)
    groups once more, and adaptive execution splits the large partitions of the other side.
    """
    return grouped.withColumn(key, F.concat(F.col(key), F.lit("")))
