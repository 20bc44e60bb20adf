"""Tables that a job writes for itself in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlens.session import new_output_dir, remove_own_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own and read back: computed once, with a short lineage."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written and read back; then the folders that this job made for it go."""
    out = written(df, name)
    for folder in folders:
        remove_own_folder(df.sparkSession, folder)
    return out
