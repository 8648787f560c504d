"""Naive Bayes, k-NN, tree, forest, reports and the hour sweep."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.operators import models as M
from dockflow.plans import models as MD
from dockflow.plans.features import FEATURE_COLUMNS, NB_TEST_SHARE
from tests.conftest import assert_same


def test_nb_parameters_match_sql(spark, sf01):
    assert_same(MD.nb_parameters(spark, sf01), MD.NB_PARAMETERS_SQL, sf01)


def test_nb_predictions_match_formula(spark, sf001):
    pred = MD.gaussian_nb_punctuality(spark, sf001).toPandas().set_index("id_1")
    params = MD.nb_parameters(spark, sf001).toPandas()
    feats = MD.load_features(spark, sf001, "test_nb")
    _, test = MD.split(feats.table, NB_TEST_SHARE)
    test = test.toPandas().set_index("id_1")
    assert set(pred.index) == set(test.index)
    classes = sorted(params["class"].unique())
    for i, row in test.iterrows():
        x = row[FEATURE_COLUMNS].to_numpy(float)
        scores = []
        for c in classes:
            p = params[params["class"] == c].sort_values("feature_position")
            var, mean = p["variance"].to_numpy(), p["mean"].to_numpy()
            scores.append(math.log(p["prior"].iloc[0])
                          + float(np.sum(-0.5 * np.log(2 * np.pi * var) - (x - mean) ** 2 / (2 * var))))
        assert pred.loc[i, "predicted"] == classes[int(np.argmax(scores))]
        probs = np.exp(np.array(scores) - max(scores))
        probs /= probs.sum()
        for c, pr in zip(classes, probs):
            assert abs(pred.loc[i, M.PROBABILITY_COLUMNS[c]] - pr) < 1e-9


def test_nb_with_two_classes_never_predicts_the_third(spark):
    rows = [(i, -1 if i % 2 else 1, float(i % 5), float(i % 3)) for i in range(40)]
    train = spark.createDataFrame(rows, "id_1 long, label int, a double, b double")
    params = [r.asDict() for r in M.nb_fit(train, ["a", "b"]).collect()]
    pred = M.nb_predict(train, params, ["a", "b"]).collect()
    assert {r["predicted"] for r in pred} <= {-1, 1}
    assert all(r["p_0"] == 0.0 for r in pred)


def test_report_gives_zero_for_never_predicted_class(spark):
    # made-up predictions: class 0 is never predicted
    pred = spark.createDataFrame([(1, -1, -1), (2, 0, -1), (3, 1, 1), (4, 1, 1)],
                                 "id_1 long, actual int, predicted int")
    conf = M.confusion_matrix(pred)
    assert conf.count() == 9 and conf.agg(F.sum("count")).collect()[0][0] == 4
    rep = {r["label"]: r for r in M.classification_report(conf).collect()}
    assert rep["0"]["precision"] == 0.0 and rep["0"]["f1"] == 0.0 and rep["0"]["support"] == 1
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["precision"] is None
    assert abs(rep["macro avg"]["recall"] - (1 + 0 + 1) / 3) < 1e-12


def _laws(pred, min_accuracy):
    pdf = pred.toPandas()
    assert pdf["id_1"].is_unique
    probs = pdf[["p_minus1", "p_0", "p_1"]].to_numpy()
    assert np.allclose(probs.sum(1), 1.0, atol=1e-9) and (probs >= 0).all() and (probs <= 1).all()
    best = np.array([-1, 0, 1])[probs.argmax(1)]
    top = probs.max(1)
    chosen = probs[np.arange(len(pdf)), pdf["predicted"].to_numpy() + 1]
    assert np.allclose(chosen, top)
    assert (pdf["actual"] == pdf["predicted"]).mean() >= min_accuracy
    return pdf, best


def test_forest_laws(spark, sf01):
    pdf, _ = _laws(MD.punctuality_forest_training(spark, sf01), 0.60)
    conf = MD.forest_confusion_matrix(spark, sf01).toPandas()
    assert conf["count"].sum() == len(pdf)
    support = pdf.groupby("actual").size()
    for a, n in support.items():
        assert conf[conf.actual == a]["count"].sum() == n


def test_tree_laws_and_segments(spark, sf01):
    _laws(MD.decision_tree_punctuality(spark, sf01), 0.55)
    seg = MD.tree_segments(spark, sf01).toPandas().set_index("node_id")
    root = seg[seg.parent_id.isna()]
    assert len(root) == 1 and seg["depth"].max() <= 6
    assert (seg["rows"] == seg["n_minus1"] + seg["n_0"] + seg["n_1"]).all()
    for nid, row in seg.iterrows():
        kids = seg[seg.parent_id == nid]
        if len(kids):
            assert kids["rows"].sum() == row["rows"]


def test_knn_approx_agrees_with_exact(spark, sf001):
    exact = MD.knn_punctuality(spark, sf001).toPandas().set_index("id_1")
    approx = MD.knn_punctuality_approx(spark, sf001).toPandas().set_index("id_1")
    assert set(exact.index) == set(approx.index) and approx.index.is_unique
    assert (approx["predicted"] == exact.loc[approx.index, "predicted"]).mean() >= 0.95
    assert set(approx["predicted"]) <= {-1, 0, 1}


def test_hour_sweep_requests_are_valid(spark, sf001):
    req = MD.hour_sweep_requests(spark, sf001).toPandas()
    assert req["truck_id"].is_unique
    for m in req["probabilities"]:
        arr = np.array([np.asarray(r) for r in m])
        assert arr.shape == (24, 3) and np.allclose(arr.sum(1), 1, atol=1e-9)
    assert (req["capacity"] == np.ceil(req["duration"] / 60)).all()


def test_hour_sweep_scores_each_booking_once(spark, sf001):
    feats, _, classes, model = MD.train_forest(spark, sf001, job="test_sweep")
    requests = MD.sweep_requests(feats, classes)
    assert "Generate" not in requests._jdf.queryExecution().toString()  # no row per booking and hour
    got = {int(r["truck_id"]): r["probabilities"] for r in requests.collect()}
    assert len(got) == feats.table.count()
    for hour in range(24):
        at_hour = feats.table.withColumn("startdate_hour", F.lit(hour))
        for r in M.tree_predict(model, at_hour, FEATURE_COLUMNS, classes).collect():
            assert got[r["id_1"]][hour] == pytest.approx([r["p_minus1"], r["p_0"], r["p_1"]], abs=1e-12)


def test_forest_feature_importance_ranks_all_features(spark, sf001):
    imp = MD.forest_feature_importance(spark, sf001).toPandas()
    assert sorted(imp["feature"]) == sorted(FEATURE_COLUMNS)
    assert list(imp["rank"]) == list(range(1, len(FEATURE_COLUMNS) + 1))
    assert abs(imp["importance"].sum() - 1.0) < 1e-9 and (imp["importance"].diff().dropna() <= 0).all()


def test_knn_matches_exhaustive_statement(spark, sf01):
    from tests.conftest import assert_same
    assert_same(MD.knn_punctuality(spark, sf01), MD.KNN_PUNCTUALITY_SQL, sf01)


def test_knn_report_reads_written_predictions(spark, sf001, monkeypatch):
    read = []
    confusion = M.confusion_matrix
    monkeypatch.setattr(M, "confusion_matrix", lambda pred: read.append(pred) or confusion(pred))
    report = {r["label"]: r for r in MD.knn_classification_report(spark, sf001).collect()}
    assert "Join" not in read[0]._jdf.queryExecution().toString()
    assert report["accuracy"]["support"] == read[0].count()


def test_training_rows_are_spread_over_tasks(spark):
    train = spark.range(1000).coalesce(1)
    assert M.spread(train, 1000).rdd.getNumPartitions() == 1
    rows = M.spread(train, 50).rdd.glom().map(len).collect()
    assert sum(rows) == 1000 and max(rows) <= 60
