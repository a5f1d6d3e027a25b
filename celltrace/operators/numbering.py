"""Dense 1..n numbering by a unique key without a single-partition window.

Rows are range-partitioned by the key, numbered inside each partition, and
shifted by the row counts of the partitions before them. Only the per-partition
counts (one row per partition) are combined globally. The numbers inside partitions
are written once: range bounds come from a sample, and a second evaluation could
deal the rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.session import SavedTables


def number_by(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add `out` = 1-based rank of `key` in ascending (binary) order.

    `key` must be unique and non-null in `df`. The result has the columns of
    `df` plus `out` as an int.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key)).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(key)))
    )
    local = SavedTables(spark).save(local, "numbered")
    counts = local.groupBy("_part").agg(F.max("_local").alias("_n"))
    # One row per partition: a global window over it is tiny.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
