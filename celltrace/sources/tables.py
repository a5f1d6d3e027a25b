"""Access to the input tables of a reconciliation, by name, from one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The tables a reconciliation reads.
TABLE_NAMES = (
    "filing_files",
    "filing_versions",
    "manifest",
    "field_dictionary",
    "pivot_rules",
    "gold_returns",
    "gold_return_lines",
    "gold_adjustments",
    "silver_returns",
    "silver_return_rows",
)


class Tables:
    """Input tables by name: the DataFrames given, and Parquet tables `<folder>/<name>.parquet` for the rest.

    Files are read lazily and once each.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder and folder.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(given or {})

    def replace(self, given: dict[str, DataFrame]) -> Tables:
        """The same tables with some replaced by DataFrames."""
        return Tables(self.spark, self.folder, self._cache | given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.folder is None:
                raise KeyError(f"no table {name} was given")
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        return self[name]

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        return {n: self[n] for n in ("gold_returns", "gold_return_lines", "gold_adjustments")}

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return {n: self[n] for n in ("silver_returns", "silver_return_rows")}
