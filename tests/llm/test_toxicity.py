"""Severity grades: order of the model, held-out accuracy, odd rows. Insults are made up for the test."""

import os

import numpy as np
from corpus_rows import SCHEMA, odd_documents
from pyspark.sql import functions as F

from spokeline.llm.queries import fitted_severity, graded_documents
from spokeline.llm.toxicity import fit_grades, fit_severity, severity


def test_fit_recovers_grades():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    score = x @ [2.0, -1.0, 0.0] + rng.logistic(size=4000)
    grades = (score > -1).astype(int) + (score > 2)
    weights, thresholds = fit_grades(x, grades, 3, penalty=0)
    assert np.abs(weights - [2, -1, 0]).max() < 0.2
    assert np.abs(thresholds - [-1, 2]).max() < 0.2


def test_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = fit_severity(graded_documents(docs, labels.where(~held_out), 10_000))
    assert model.thresholds == sorted(model.thresholds)
    out = severity(docs, model).join(labels.where(held_out), F.col("id") == F.col("doc_id")).collect()
    toxic, clean = ([r for r in out if r.toxic == t] for t in (1, 0))
    assert sum(r.p_toxic > 0.5 for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.p_toxic > 0.5 for r in clean) <= 0.005 * len(clean)
    assert all(0 <= r.severity <= 2 for r in out)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    out = severity(docs, fit_severity(graded_documents(docs, none, 10))).collect()
    assert len(out) == len(odd_documents()) and all(r.severity < 1e-6 for r in out)
    labels = spark.createDataFrame([(d[0], 1, int("blue" in (d[1] or ""))) for d in odd_documents()], none.schema)
    model = fit_severity(graded_documents(docs, labels, 1000))
    assert severity(docs, model).count() == len(odd_documents())
    assert severity(docs.limit(0), model).count() == 0


def test_repeated_documents_count_once(spark):
    docs = spark.createDataFrame([(1, "same text")] * 500 + [(k, f"text {k}") for k in range(2, 12)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1, k % 2) for k in range(1, 12)] + [(1, 1, 1)] * 50, "doc_id bigint, quality int, toxic int")
    texts = [r.text for r in graded_documents(docs, labels, 100).collect()]
    assert sorted(texts) == sorted(["same text"] + [f"text {k}" for k in range(2, 12)])
    assert graded_documents(docs, labels, 5).count() == 5


def test_features_of_documents_outside_the_fit(spark):
    """A rare insult counts although few of its documents are among those the weights are fitted on."""
    insults = {k: "grubface" if k % 100 == 0 else "mudbrain" for k in range(0, 2000, 5)}
    docs = spark.createDataFrame([(k, f"{insults.get(k, 'plain')} number {k}") for k in range(2000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1, int(k in insults)) for k in range(2000)], "doc_id bigint, quality int, toxic int")
    assert "grubface" in fitted_severity(docs, labels, most=100).features
    assert "grubface" not in fit_severity(graded_documents(docs, labels, 100)).features
    assert fitted_severity(docs, labels, most=1).thresholds
