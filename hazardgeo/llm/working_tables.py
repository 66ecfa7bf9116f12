"""Tables written to the shared working folder, so that later jobs start from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazardgeo.session import new_work_path


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` below ``spark.checkpoint.dir`` and read it back."""
    path = new_work_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
