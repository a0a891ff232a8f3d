"""Reading the landed and warehouse tables of one data directory."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet`` (a file or a directory)."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Landing:
    """The tables of one data directory, read lazily by name.

    Scans are plain Parquet reads, so the columns a job selects and the filters it
    applies are pushed into the scan by Catalyst.
    """

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
