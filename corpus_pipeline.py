"""From raw documents to packed training rows, in five stages.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps, in the
columns it got; the last returns where each document's tokens are packed. Between
stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.mixing import mix
from orderlake.llm.packing import default_tokenizer, pack_documents
from orderlake.llm.quality import judge
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.store import stored
from orderlake.llm.substring import remove_repeated_passages
from orderlake.sources.tables import read_table


#: The columns that stages read or change. All others pass through under names that no operator uses.
USED = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_other_columns(stage: Stage) -> Stage:
    """``stage`` with the documents' other columns kept, whatever their names."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        hidden = {name: f"other_column_{i}" for i, name in enumerate(docs.columns) if name not in USED}
        kept = stage(spark, docs.withColumnsRenamed(hidden), tables_dir)
        return kept.withColumnsRenamed({new: name for name, new in hidden.items()})

    return run_stage


@passing_other_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the labelled ones."""
    return judge(docs, read_table(spark, tables_dir, "labels")).where("kept").select(docs.columns)


@passing_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows repeated under one id stay or go together."""
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@passing_other_columns
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    A changed text is its kept words joined by spaces; n_chars follows where there is one."""
    kept = remove_repeated_passages(docs).withColumn("text", F.coalesce("kept_text", "text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


@passing_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in their sources' target shares; one taken twice is there twice."""
    taken = mix(docs).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of the documents' tokens in training rows."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_rows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
