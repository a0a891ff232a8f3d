"""Writers.  Every write is a Spark job whose tasks write their own files, so a lost
executor only re-runs its tasks.  Output of earlier runs is never rewritten: a run
overwrites partitions only inside the folder it created itself."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A table written earlier.

    With ``schema``, partition values keep their type (source ``007`` stays text) and a table
    without any file, as an empty batch leaves it, reads as empty.
    """
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("source",)) -> bool:
    """Append a batch to a table partitioned by source; an empty batch writes nothing.

    Returns whether anything was written.  The emptiness probe reads one row only.
    """
    if df.isEmpty():
        return False
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("source",)) -> bool:
    """Replace only the partitions present in ``df``; others are untouched, an empty batch is a no-op."""
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return True


def replace_table(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    """Create or replace catalog table ``name`` from ``df``'s own schema, then read it back.

    ``name`` is a view of the newest version.  A version is a table of its own under
    ``location``; once it is complete, one catalog statement swaps schema and rows together,
    so readers never see a half-written table and nothing of an earlier version survives.
    """
    version = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    return spark.table(name)


LOG_COLUMNS = ("log_dtm", "log_type", "log_message", "start_dtm", "end_dtm")


def append_log(spark: SparkSession, path: str, log_type: str, message: str, start_text: str, end_text: str) -> None:
    """Append one run-log row; text is stored as given (quotes and line breaks included)."""
    row = spark.createDataFrame(
        [(end_text, log_type, message, start_text, end_text)], ", ".join(f"{c} string" for c in LOG_COLUMNS)
    )
    row.coalesce(1).write.mode("append").parquet(path)
