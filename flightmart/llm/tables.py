"""Reading the text tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.session import new_output_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it as read back.

    Later steps then start from files that any executor can read, so a lost
    executor costs a task and not the whole lineage.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
