"""Reading the tables of one survey round from a folder.

Every export arrives as text: columns are cast to strings on read and no type
is guessed. Forms, choices, the gazetteer and the plan keep a fixed size
whatever the round size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from siftwell.functions.columns import col

HOUSEHOLD_EXPORTS = {"cholera": "hh_cholera", "common": "hh_common"}
KEY_INFORMANT_EXPORTS = {"cholera": "ki_cholera", "common": "ki_common"}

EXPORTS = (*HOUSEHOLD_EXPORTS.values(), *KEY_INFORMANT_EXPORTS.values())


# Names a row by its file and its place there, however the file is split among tasks.
ROW = "row_name"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and order."""
    return df.select(
        [
            col(f.name) if isinstance(f.dataType, T.StringType) else col(f.name).cast("string").alias(f.name)
            for f in df.schema.fields
        ]
    )


def read_export(spark: SparkSession, folder: str, name: str, named_rows: bool = False) -> DataFrame:
    """A questionnaire export as an all-text table; with ``named_rows``, each row has its ``ROW`` too."""
    table = read_table(spark, folder, name)
    if named_rows:
        table = table.withColumn(ROW, F.concat_ws(":", "_metadata.row_index", F.xxhash64("_metadata.file_path")))
    return as_text(table)


def read_form(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "form_questions")


def read_choices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "form_choices")


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "admin_areas")


def read_plan(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "analysis_plan")


def read_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed logs; files may differ in their columns."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(folder, "cleaning_feedback"))


def read_followup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pcode_followup")
