"""From raw documents to token files for training, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. ``run``
writes every stage's result to the shared folder and reads it back, so a stage
never repeats the work of an earlier one. All stages but the last return the
columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import queries
from orderlens.llm.decontamination import contained_items
from orderlens.llm.shingle_join import near_duplicate_classes, stored
from orderlens.llm.source_mix import mixed_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return docs.filter(queries.toxicity_score(docs, labels) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class of near copies. Rows that repeat a
    doc_id, or have none, stay once for each text."""
    copies = near_duplicate_classes(docs).filter("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = docs.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.filter(F.size(contained_items(docs, benchmark)) == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, and the index read back from them."""
    return queries.write_and_index(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
