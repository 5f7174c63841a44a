"""Tables that cut a job in two: written once to the shared folder, then reread.

A written table survives the loss of executors, is computed once however often
it is read, and tells the planner its size, so that a join broadcasts it only
when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.session import work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
