"""One function per job: reads the tables of a folder and runs an operator on
all their rows. Each takes (spark, tables_dir)."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (backoff_lm, decontamination, outliers, packing, shingle_join, source_mix,
                           token_alignment, token_counts, token_files, toxicity, vector_codes)
from orderlens.llm.personal_data import KINDS, find_personal_data
from orderlens.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files and index what is read
    back: where each document starts, its length and a checksum."""
    return write_and_index(spark, _table(spark, tables_dir, "documents"))


def write_and_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), path)
    return token_files.token_index(spark, path)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training mix takes each document, by source weight."""
    return source_mix.mix(_table(spark, tables_dir, "documents")).drop("repeats")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document and whether they exceed the context length."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     _tokenizer("word_bpe_49k.json"))


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document's id falls into the part kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Column:
    """A column of ``docs`` with the score of a model that is fitted without
    the held-out fifth of the labels."""
    return toxicity.toxicity(docs, toxicity.fit(docs, labels.filter(~_held_out(5, 0))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = _table(spark, tables_dir, "documents")
    score = toxicity_score(docs, _table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", _held_out(5, 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id and edits."""
    docs = _table(spark, tables_dir, "documents")
    found = decontamination.contained_items(docs, _table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("_i")).select("doc_id", "_i.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near copies."""
    return shingle_join.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return outliers.judge(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _held_out(7, 2)
    scores = backoff_lm.score(docs, F.coalesce(~held_out, F.lit(True)))
    return scores.select("doc_id", held_out.alias("held_out"),
                         *[c for c in scores.columns if c != "doc_id"])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint")
                    .alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"),
                                    _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


@contextmanager
def _rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers fewer rows at a time in what runs meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    links = token_alignment.links(_table(spark, tables_dir, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    links = shingle_join.stored(links, "token-links")
    with _rows_per_batch(spark, 1000):  # a row holds all links of a text
        return shingle_join.stored(token_alignment.judge_links(links), "judged-links")


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as one byte per part, with the error of each label."""
    vectors = vector_codes.integer_parts(_table(spark, tables_dir, "embeddings"), "embedding")
    codebooks = vector_codes.fit_codebooks(vectors)
    rows = vector_codes.encode_vectors(vectors, codebooks).checkpoint()
    labels = rows.groupBy(F.col("label").alias("_label")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).cast("bigint").alias("label_error"))
    return (rows.join(labels, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256")))
