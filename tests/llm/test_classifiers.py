"""Classifiers and resampling on labelled documents that they have not seen, and on odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import queries, toxicity
from eventide.llm.quality import fit_quality, passes_base_rules, quality_rules
from eventide.llm.queries import held_out
from eventide.llm.resampling import importance_sample, kth_largest
from eventide.llm.toxicity import fit_toxicity, toxicity_score
from eventide.session import load_table
from tests.llm.rows import documents, empty


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return load_table(spark, folder, "documents"), load_table(spark, folder, "labels")


def test_toxicity_of_held_out_documents(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    seen = docs.where(held_out("doc_id")).join(labels, "doc_id").select("toxic", (toxicity_score("text", model) >= 0.3).alias("said"))
    n = {(r.toxic, r.said): r["count"] for r in seen.groupBy("toxic", "said").count().collect()}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.85
    assert n.get((0, True), 0) / n[0, False] < 0.02


def average_precision(labels, scores):
    hits = np.asarray(labels)[np.argsort(-np.asarray(scores), kind="stable")] == 1
    return (np.cumsum(hits) / np.arange(1, len(hits) + 1))[hits].mean()


def test_label_model_outweighs_wrong_labels(labelled, monkeypatch):
    """With one label in five flipped for the test, the label model beats a fit on the labels themselves."""
    docs, labels = labelled
    flipped = F.when(F.xxhash64("doc_id") % 5 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    wrong = labels.where(~held_out("doc_id")).withColumn("toxic", flipped.cast("int"))
    with_label_model = fit_toxicity(docs, wrong)
    monkeypatch.setattr(toxicity, "label_posterior", lambda votes, truth: truth)
    on_labels = fit_toxicity(docs, wrong)
    rows = (docs.where(held_out("doc_id")).join(labels, "doc_id")
            .select("toxic", toxicity_score("text", with_label_model).alias("a"), toxicity_score("text", on_labels).alias("b")).collect())
    truth = [r.toxic for r in rows]
    assert average_precision(truth, [r.a for r in rows]) > average_precision(truth, [r.b for r in rows])


def test_label_posterior_finds_the_wrong_labels():
    draw = np.random.default_rng(4)
    truth = draw.random(4000) < 0.3
    votes = np.stack([np.where(truth, draw.random(4000) < 0.7, draw.random(4000) < 0.02) for _ in range(4)], axis=1).astype(float)
    votes = np.column_stack([votes, votes[:, 0]])  # the last voter echoes the first
    labels = np.where(draw.random(4000) < 0.2, ~truth, truth).astype(float)
    assert ((toxicity.label_posterior(votes, labels) >= 0.5) == truth).mean() > 0.97


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.where(~held_out("doc_id")), 2_000)
    seen = (docs.where(held_out("doc_id")).join(labels, "doc_id").select("quality", quality_rules("text", model).alias("r"))
            .where(passes_base_rules(F.col("r"))).select("quality", (F.col("r.quality") >= 0.5).alias("said")))
    n = {(r.quality, r.said): r["count"] for r in seen.groupBy("quality", "said").count().collect()}
    assert n.get((1, False), 0) / n[1, True] < 0.03
    assert n.get((0, True), 0) / n[0, False] < 0.2


def test_text_statistics(spark):
    rows = [(1, "a b c a b c d\n\na b\nx y\nx y\n x y", "s"), (2, "é # $ <x>", "s"), (3, None, "s")]
    model = fit_quality(empty(spark), spark.createDataFrame([], "doc_id long, quality int"))
    found = {r.doc_id: tuple(r.r)[:5] for r in documents(spark, rows).select("doc_id", quality_rules("text", model).alias("r")).collect()}
    # runs said twice: "a b c", "x y x" and "y x y"
    assert found == {1: (15, 15, 0, 1, 12), 2: (4, 6, 4, 0, 0), 3: (0, 0, 0, 0, 0)}


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(spark)
    toxic, good = fit_toxicity(docs, none), fit_quality(docs, none)
    rows = docs.select(toxicity_score("text", toxic).alias("t"), quality_rules("text", good).alias("q")).collect()
    assert len(rows) == 11 and all(0 <= r.t < 0.3 and r.q.quality > 0.5 for r in rows)
    assert empty(spark).select(toxicity_score("text", toxic)).count() == 0
    one_class = spark.createDataFrame([(i, 1, 1) for i in range(1, 9)], "doc_id long, quality int, toxic int")
    assert docs.select(toxicity_score("text", fit_toxicity(docs, one_class)).alias("t")).where("t BETWEEN 0 AND 1").count() == 11


def test_importance_sample_prefers_the_target(spark):
    like = [(i, f"red apple pie {i}", "s") for i in range(100)]
    unlike = [(i, f"noise ### $$$ {i}", "s") for i in range(100, 200)]
    docs = documents(spark, like + unlike)
    drawn = importance_sample(docs, docs.where("doc_id < 50"), 0.5)
    ids = sorted(r.doc_id for r in drawn.collect())
    assert len(ids) == 100 and sum(i < 100 for i in ids) > 65
    assert ids == sorted(r.doc_id for r in importance_sample(docs, docs.where("doc_id < 50"), 0.5).collect())
    assert importance_sample(empty(spark), empty(spark), 0.5).count() == 0
    assert importance_sample(documents(spark), empty(spark), 1.0).count() == 11


def test_resampling_counts_all_good_documents(spark, tmp_path, monkeypatch):
    spark.range(15_000).selectExpr("id AS doc_id", "'word' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(15_000).selectExpr("id AS doc_id", "int(id < 12000) AS quality")
    labels.union(labels.where("doc_id < 10")).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(queries, "importance_sample", lambda docs, target, fraction: target)
    assert queries.resampled_documents(spark, str(tmp_path)).count() == 12_000


def test_kth_largest(spark):
    values = [5, -3, 5, 10**12, 0, -(10**12), 7]
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    assert [kth_largest(frame, "v", k, 4) for k in range(1, 9)] == [*sorted(values, reverse=True), None]
