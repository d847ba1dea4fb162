"""Tables that are replaced as a whole: complete versions beside a log of the committed ones."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "number BIGINT, folder STRING"


def _newest(spark: SparkSession, location: str):
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{location}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy(F.desc("number"), "folder").first()


def write_version(table: DataFrame, location: str, number: int | None = None) -> None:
    """Write ``table`` as version ``number`` of ``location``, by default the next one.

    Readers see it once its commit is written, so a failed run leaves an unused folder but
    never a partial table.  A number written twice must hold the same rows.
    """
    spark = table.sparkSession
    folder = f"versions/{uuid.uuid4().hex}"
    table.write.parquet(f"{location}/{folder}")
    if number is None:
        last = _newest(spark, location)
        number = last["number"] + 1 if last else 0
    spark.createDataFrame([(number, folder)], COMMITS).coalesce(1).write.mode("append").parquet(f"{location}/commits")


def read_version(spark: SparkSession, location: str, schema: str | StructType) -> DataFrame:
    """The newest committed version, or no rows before the first one."""
    last = _newest(spark, location)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{location}/{last['folder']}")


def replace_groups(table: DataFrame, location: str, groups: DataFrame) -> None:
    """Write a version in which ``table`` takes the place of all earlier rows of ``groups``.

    ``groups`` holds the key columns of the groups to replace, also of those that have no rows
    any more.  Others stay as they are, so writing the same rows again changes nothing.
    """
    earlier = read_version(table.sparkSession, location, table.schema)
    kept = earlier.join(groups.distinct(), groups.columns, "left_anti").select(*table.columns)
    write_version(table.unionByName(kept), location)
