"""Queries that apply the operators of this package to whole tables.

Each takes a session and a folder of Parquet tables: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.infilling import fill_in_middle, without_infilling
from eventide.llm.licenses import license_scan
from eventide.llm.mixing import mix_sources
from eventide.llm.neighbours import nearest_neighbours
from eventide.llm.pieces import encode_pieces
from eventide.llm.quality import fit_quality, passes_base_rules, quality_rules
from eventide.llm.resampling import importance_sample
from eventide.llm.secret_scan import RULES, secret_spans, span_list
from eventide.llm.simhash import near_duplicates
from eventide.llm.spelling import spelling_variants, word_counts
from eventide.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from eventide.session import load_table

#: A text counts as toxic from this score on.
TOXIC_FROM = 0.3
#: A text of good quality has at least this calibrated probability.
GOOD_FROM = 0.5


def held_out(doc_id: str) -> Column:
    """A fixed quarter of the documents, whose labels are kept for measuring classifiers."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def resampled_documents(spark: SparkSession, tables_dir: str, fraction: float = 0.85) -> DataFrame:
    """Importance sample of the documents towards all those labelled as good quality.

    Labels grow with the documents, so both are always shuffled by id, also where few labels would fit a broadcast.
    """
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    good = docs.join(labels.where("quality = 1").hint("shuffle_hash"), "doc_id", "left_semi")
    return importance_sample(docs, good, fraction)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept for training."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    rules = docs.select("doc_id", quality_rules("text", fit_quality(docs, labels)).alias("r"))
    passes = passes_base_rules(F.col("r"))
    return rules.select("doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words",
                        (~passes).alias("base_failed"), (passes & (F.col("r.quality") >= GOOD_FROM)).alias("kept"),
                        F.col("r.quality").alias("quality"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    found = near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model that has not seen the labels of held-out documents."""
    return fit_toxicity(docs, labels.where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score("text", toxicity_model(docs, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and tags of every document."""
    found = load_table(spark, tables_dir, "documents").select("doc_id", license_scan("text").alias("x"))
    return found.select("doc_id", "x.n_words", "x.n_base", "x.first_word", "x.last_word",
                        F.array_join("x.base_labels", ",").alias("base_labels"), F.array_join("x.labels", ",").alias("labels"),
                        "x.score", "x.permitted")


def piece_encodings(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids, of the text that they decode to and of the bytes behind each piece.

    ``model_file`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names; it is
    read here and sent along, so executors need no copy.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = load_table(spark, tables_dir, "documents").select("doc_id", encode_pieces("text", model, ("ids", "decoded", "spans_sha256")).alias("x"))
    return found.select("doc_id", F.size("x.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("x.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("x.decoded", 256).alias("decoded_sha256"), "x.spans_sha256")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts of the three most common kinds."""
    found = secret_spans(load_table(spark, tables_dir, "documents")).select("doc.doc_id", "spans")
    common = F.filter("spans", lambda s: s.kind_no < 3)
    count = lambda no: F.size(F.filter("spans", lambda s: s.kind_no == no)).cast("long").alias(f"n_{RULES[no].kind}")
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(span_list(common), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mix_sources(load_table(spark, tables_dir, "documents"), word_count("text"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents, a share of them misspelt on purpose, with the common spelling that each belongs to."""
    counts = word_counts(load_table(spark, tables_dir, "documents"), misspell=31)
    return spelling_variants(counts.where("n >= 2"))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut and reordered for infilling, with digests of the result and of the text restored from it."""
    found = load_table(spark, tables_dir, "documents").select("doc_id", fill_in_middle("text", F.col("doc_id").cast("string")).alias("x"))
    return found.select("doc_id", F.col("x.n_units").alias("n"), "x.form", "x.prefix_chars", "x.middle_chars",
                        F.sha2("x.output", 256).alias("output_sha256"),
                        F.sha2(without_infilling("x.output", "x.form"), 256).alias("restored_sha256"))


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each one whose vec_id is divisible by ``every``."""
    vectors = load_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
