"""Intermediate tables kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder, and read again.

    This cuts lineage so that nothing above is computed twice or lost with an
    executor, and gives the planner the real size of what follows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replacing(df: DataFrame, name: str, earlier: str | None) -> tuple[DataFrame, str]:
    """Like ``stored``, for a table that takes the place of ``earlier`` and may be made from it; also returns its folder."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if earlier is not None:
        remove(df.sparkSession, earlier)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the running job made in the shared work folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
