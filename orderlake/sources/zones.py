"""Writing and reading the Parquet zones.

Partitioned writes are rebalanced on the partition key first: adaptive
execution then coalesces small partitions and splits a skewed one, so a date
holding a third of the rows is written by several tasks while most dates get
one file.  Overwrites replace the whole dataset (static overwrite), so
partitions absent from a re-run disappear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], observation: Observation | None = None) -> None:
    """Replace the dataset at ``path`` with ``df`` partitioned by ``keys``.

    When an observation is given, the rows written are counted during the
    write itself (no extra scan).
    """
    out = df.hint("rebalance", *keys)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").partitionBy(*keys).parquet(path)


def write_dataset(df: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Replace the unpartitioned dataset at ``path`` with ``df``."""
    out = df
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(path)


def read_zone(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a zone dataset; with ``schema``, partition values keep the types
    they were written with instead of being re-inferred from folder names, and
    columns come in schema order (Spark itself puts partition columns last)."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f"`{n}`" for n in schema.fieldNames()])


def read_zone_text_partitions(spark: SparkSession, path: str, text_columns: Sequence[str] = ("order_date",)) -> DataFrame:
    """Read a zone whose schema is not known in advance, keeping the named
    partition columns as text.

    Spark infers partition column types from folder names, so a folder of
    ISO days would come back as dates and a folder of yyyyMMdd as integers;
    the data columns' types come from the files.
    """
    return read_zone(spark, path, text_partition_schema(spark, path, text_columns))


def text_partition_schema(spark: SparkSession, path: str, text_columns: Sequence[str]) -> StructType:
    """The schema of a zone's files, with the named partition columns as text."""
    inferred = spark.read.parquet(path).schema
    return StructType([StructField(f.name, StringType(), True) if f.name in text_columns else f for f in inferred.fields])


def _located(spark: SparkSession, path: str):
    """A path and its file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hadoop_path, file_system = _located(spark, path)
    return file_system.exists(hadoop_path)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders right below ``path``; none if there is no such folder."""
    hadoop_path, file_system = _located(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [str(entry.getPath()) for entry in file_system.listStatus(hadoop_path) if entry.isDirectory()]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the calling run itself has written."""
    hadoop_path, file_system = _located(spark, path)
    file_system.delete(hadoop_path, True)


def _full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system's scheme and authority, without ``..``."""
    hadoop_path, file_system = _located(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().normalize()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two dataset paths are the same or one lies inside the other,
    however they are written."""
    a, b = _full_path(spark, a), _full_path(spark, b)
    return a.startswith(b) or b.startswith(a)


def promote_dataset(spark: SparkSession, source: str, target: str, schema: StructType | None = None, observation: Observation | None = None) -> None:
    """Copy a dataset to the next zone, unpartitioned, replacing the target.

    Former partition columns become ordinary columns at the end.  A target
    that overlaps its source is refused, since overwriting it would delete
    the input being read.
    """
    if overlaps(spark, source, target):
        raise ValueError(f"target {target} overlaps source {source}")
    write_dataset(read_zone(spark, source, schema), target, observation)


def observed_rows(observation: Observation) -> int:
    """Rows counted by an observation during a finished write."""
    return int(observation.get.get("rows", 0) or 0)
