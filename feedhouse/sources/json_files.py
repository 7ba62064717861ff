"""JSON files: multi-line JSON arrays per load, and JSON Lines chunk files.

JSON Lines is the layout to prefer: Spark splits it across tasks. A multi-line JSON array is
one record spanning the file, so each array file is read by a single task; arrays are written
one per load so that the unit of a read is still bounded by a day's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_json_arrays(df: DataFrame, folder: str, group_col: str) -> None:
    """Write each ``group_col`` value's rows as one file holding a JSON array of objects.

    Nulls are written out; the group column goes into the folder name (``group_col=value``).
    Rows stream through one writer per group as lines ``[obj,`` ... ``obj]``; no group is ever
    held in memory as one value.
    """
    fields = [c for c in df.columns if c != group_col]
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    w = Window.partitionBy(group_col).orderBy(F.monotonically_increasing_id())
    numbered = df.select(group_col, obj.alias("_j")).withColumn("_n", F.row_number().over(w))
    numbered = numbered.withColumn("_last", F.count("*").over(Window.partitionBy(group_col)))
    line = F.concat(F.when(F.col("_n") == 1, F.lit("[")).otherwise(F.lit("")), F.col("_j"),
                    F.when(F.col("_n") == F.col("_last"), F.lit("]")).otherwise(F.lit(",")))
    (numbered.repartition(group_col).sortWithinPartitions(group_col, "_n")
     .select(group_col, line.alias("value"))
     .write.mode("errorifexists").partitionBy(group_col).text(folder))


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One row per element of multi-line JSON array files, with a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_json_chunks(df: DataFrame, folder: str, max_records: int = 1800) -> None:
    """Write JSON Lines files of at most ``max_records`` records each, UTF-8, non-ASCII text
    unescaped, nulls kept. Spark rolls to a new file at the limit and writes no file for an
    empty task."""
    (df.write.mode("errorifexists").option("maxRecordsPerFile", max_records)
     .option("ignoreNullFields", False).json(folder))


def chunk_sizes(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Records per written file, read back from the files themselves."""
    rows = read_json_lines(spark, folder, schema).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"))
    return rows.groupBy("file_name").agg(F.count("*").alias("records"))
