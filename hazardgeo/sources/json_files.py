"""JSON inputs and outputs.

Raw news dumps are files that each hold one JSON array. They are read whole
(one file per task, ``wholetext``) and parsed with a declared array schema, so
a malformed file yields a null array that is reported instead of failing the
job. Exports are JSON Lines folders written with null fields kept, which reads
back to the same rows with the same schema; large inputs should prefer JSON
Lines, which Spark splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_arrays(spark: SparkSession, path: str, element: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Elements of every JSON-array file under ``path``, and the malformed files.

    Returns (rows with file, any partition columns of the folder layout,
    position from 0 and the element's fields; malformed files with a reason).
    Array order is kept in ``position``. A JSON array cannot be split, so each
    file is parsed by one task: keep files to a bounded size.
    """
    text = spark.read.text(path, wholetext=True)
    extra = [c for c in text.columns if c != "value"]
    # Parsing with a schema alone would also take a single object, or an array followed by other text.
    parts = F.from_json(F.concat(F.lit("["), "value", F.lit(',"end"]')), "array<string>")
    is_array = (F.size(parts) == 2) & F.get(parts, F.lit(0)).startswith("[") & (F.get(parts, F.lit(1)) == "end")
    files = text.select(
        F.input_file_name().alias("file"),
        *extra,
        F.when(is_array, F.from_json(F.col("value"), T.ArrayType(element))).alias("items"),
    )
    rows = files.where(F.col("items").isNotNull()).select(
        "file", *extra, F.posexplode("items").alias("position", "item")
    ).select(
        "file",
        *extra,
        F.col("position").cast("long").alias("position"),
        *[F.col(f"item.{f.name}").alias(f.name) for f in element.fields],
    )
    malformed = files.where(F.col("items").isNull()).select(
        "file", *extra, F.lit("not_a_json_array").alias("reason")
    )
    return rows, malformed


def load_json_arrays(spark: SparkSession, path: str, element: T.StructType, report_path: str) -> DataFrame:
    """The rows of ``read_json_arrays``; files that hold no JSON array are listed, with the
    reason, in a new table at ``report_path``."""
    rows, malformed = read_json_arrays(spark, path, element)
    malformed.select("file", "reason").write.parquet(report_path)
    return rows


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines with null fields written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema."""
    return spark.read.schema(schema).json(path)
