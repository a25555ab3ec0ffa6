"""Bounded samples of labelled documents, from which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` labelled documents as (text, label), the same ones at each run.

    ``labels`` has doc_id and an integer column ``label``; a document labelled more than once
    takes the largest label, and rows without a label or an id are left out. The chosen ids
    number ``most`` at the very most, so they can be broadcast to the documents.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
