"""Write a DataFrame as a table in the shared checkpoint folder and read it back.

Used where a result is reused many times (model training) or must survive
the loss of executors: the written table cuts the lineage, so a lost partition
is read again instead of recomputed through the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockflow.session import new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
