"""Tables written to the shared folder between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindling.session import checkpoint_root, run_tag


def staging_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, below the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/{name}-{run_tag()}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor depend on the
    executors that did it."""
    path = staging_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
