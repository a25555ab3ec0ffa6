"""From raw documents to training tokens, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes the documents that the one before it kept and the
folder of tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.mixing import mix_sources
from eventide.llm.pieces import encode_pieces
from eventide.llm.queries import TOXIC_FROM, toxicity_model, word_count
from eventide.llm.secret_scan import redacted, secret_spans
from eventide.llm.simhash import near_duplicates
from eventide.llm.toxicity import toxicity_score
from eventide.session import load_table, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity_model(docs, load_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score("text", model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Rows that repeat a doc_id and its text count as one document, different texts under one doc_id
    as several. A row without a doc_id stays, as no group can name it.
    """
    key = ["doc_id", "_text_hash"]
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    named = hashed.select(F.when(F.col("doc_id").isNotNull(), F.struct(*key)).alias("doc_id"), "text")
    first = near_duplicates(named).where("doc_id = component_id").select("doc_id.*").distinct()
    return hashed.join(first, key).dropDuplicates(key).select(docs.columns).union(docs.where("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = secret_spans(docs).select("doc.*", F.when(F.col("doc.text").isNotNull(), redacted(F.col("text"), F.col("spans"))).alias("_clean"))
    clean = clean.withColumn("text", F.col("_clean")).drop("_clean")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them, which may be never.

    Rows without a doc_id all come as often as the most used of them.
    """
    copies = mix_sources(docs, word_count("text")).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_doc_id")
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document and the bytes of its text behind each piece."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return docs.select("doc_id", "lang", "source", encode_pieces("text", model).alias("x")).select(
        "doc_id", "lang", "source", "x.ids", "x.begins", "x.ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it wrote."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
