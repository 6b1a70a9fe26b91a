"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsluice.config import new_run_dir


#: The column that :func:`numbered` adds.
ROW = "_row_number"


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``table`` has."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` once under the session's checkpoint folder and read it back.

    Later passes start from the files, so they neither repeat the work behind
    them nor depend on an executor that may be gone.
    """
    spark = table.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def numbered(table: DataFrame) -> DataFrame:
    """``table``, stored with a number for each row, so that rows can be told apart where ids repeat or are null."""
    return stored(table.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
