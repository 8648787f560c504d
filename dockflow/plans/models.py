"""Model jobs: naive Bayes, decision tree, random forest, reports and the hour sweep.

Every job starts from the feature table written by
:func:`dockflow.plans.features.write_feature_table` (the features are persisted
as a table before any fitting) and splits it by the seeded hash of the booking
id, so train and test sets do not depend on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.hashing import is_test_row
from dockflow.operators import models as M
from dockflow.operators.forest_sweep import load_forest, sweep_probabilities
from dockflow.operators.knn import knn_predict
from dockflow.operators.materialize import materialize
from dockflow.operators.tree_segments import load_nodes, segments
from dockflow.plans.features import (BOOKING_FEATURE_TABLE_SQL, FEATURE_COLUMNS, FOREST_TEST_SHARE,
                                     KNN_TEST_SHARE, NB_TEST_SHARE,
                                     TREE_TEST_SHARE, write_feature_table)
from dockflow.session import new_run_dir

TREE_DEPTH = 10
FOREST_TREES = 30
SEGMENT_DEPTH = 6


@dataclass
class Features:
    """The written feature table (label column ``label``) and its run folder."""
    table: DataFrame
    labelled: DataFrame
    run_dir: str


def load_features(spark: SparkSession, data_dir: str, job: str) -> Features:
    run_dir = new_run_dir(spark, job)
    table_path, _ = write_feature_table(spark, data_dir, run_dir)
    table = spark.read.parquet(table_path).withColumn("label", F.col("punctuality").cast("int"))
    labelled = spark.read.parquet(f"{run_dir}/labelled_bookings")
    return Features(table, labelled, run_dir)


def split(table: DataFrame, share: float, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    marked = table.withColumn("__test", is_test_row("id_1", share, seed))
    return marked.where(~F.col("__test")).drop("__test"), marked.where(F.col("__test")).drop("__test")


# --- naive Bayes ----------------------------------------------------------------------------

def _nb(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = load_features(spark, data_dir, "gaussian_nb")
    train, test = split(feats.table, NB_TEST_SHARE)
    params = M.nb_fit(train, FEATURE_COLUMNS)
    params_path = f"{feats.run_dir}/nb_parameters"
    params.write.parquet(params_path)
    params = spark.read.parquet(params_path)
    return params, test


def nb_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors, per-feature means and smoothed variances of Gaussian naive Bayes."""
    return _nb(spark, data_dir)[0]


def _nb_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    params, test = _nb(spark, data_dir)
    fitted = [r.asDict() for r in params.collect()]  # 3 classes x 13 features
    pred = M.nb_predict(test, fitted, FEATURE_COLUMNS)
    return pred.select("id_1", F.col("label").alias("actual"), "predicted", "p_minus1", "p_0", "p_1")


def gaussian_nb_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes class and probabilities of each held-out booking."""
    return _nb_predictions(spark, data_dir)


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out bookings by actual and naive-Bayes-predicted class."""
    return M.confusion_matrix(_nb_predictions(spark, data_dir))


def nb_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of naive Bayes on held-out bookings."""
    return M.classification_report(M.confusion_matrix(_nb_predictions(spark, data_dir)))


# --- k nearest neighbours ------------------------------------------------------------------

KNN_K = 5


def _knn(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    feats = load_features(spark, data_dir, "knn")
    train, test = split(feats.table, KNN_TEST_SHARE)
    return knn_predict(train, test, FEATURE_COLUMNS, k=KNN_K, exact=exact)


def knn_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-nearest-neighbour class of each held-out booking."""
    return _knn(spark, data_dir, exact=True)


def knn_punctuality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour class from the nearby grid cells only (no exactness proof)."""
    return _knn(spark, data_dir, exact=False)


def knn_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the exact k-NN predictions, which are written so that they are made once."""
    predictions = materialize(knn_punctuality(spark, data_dir), "knn_predictions")
    return M.classification_report(M.confusion_matrix(predictions))


# --- decision tree --------------------------------------------------------------------------

def _tree(spark: SparkSession, data_dir: str):
    feats = load_features(spark, data_dir, "decision_tree")
    train, test = split(feats.table, TREE_TEST_SHARE)
    classes = M.seen_classes(train)
    model = M.fit_tree_model(train, FEATURE_COLUMNS, classes, forest=False, max_depth=TREE_DEPTH)
    model_path = f"{feats.run_dir}/model"
    model.write().save(model_path)
    return feats, train, test, classes, model, model_path


def decision_tree_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree trained on half the bookings, scoring the other half."""
    _, _, test, classes, model, _ = _tree(spark, data_dir)
    pred = M.tree_predict(model, test, FEATURE_COLUMNS, classes)
    return pred.select("id_1", F.col("label").alias("actual"), "predicted", "p_minus1", "p_0", "p_1")


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the fitted tree down to depth 6: rule path, training rows, class mix."""
    _, train, _, _, _, model_path = _tree(spark, data_dir)
    nodes = load_nodes(spark, model_path)
    return segments(spark, train, nodes, FEATURE_COLUMNS, SEGMENT_DEPTH)


# --- random forest --------------------------------------------------------------------------

def train_forest(spark: SparkSession, data_dir: str, job: str = "punctuality_forest"):
    """Fit the 30-tree forest on the training share; save it beside the features."""
    feats = load_features(spark, data_dir, job)
    train, test = split(feats.table, FOREST_TEST_SHARE)
    classes = M.seen_classes(train)
    model = M.fit_tree_model(train, FEATURE_COLUMNS, classes, forest=True,
                             max_depth=TREE_DEPTH, num_trees=FOREST_TREES)
    model.write().save(f"{feats.run_dir}/model")
    return feats, test, classes, model


def _forest_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    feats, test, classes, model = train_forest(spark, data_dir)
    pred = M.tree_predict(model, test, FEATURE_COLUMNS, classes).select(
        "id_1", F.col("label").alias("actual"), "predicted", "p_minus1", "p_0", "p_1")
    path = f"{feats.run_dir}/test_predictions"
    pred.write.parquet(path)
    pred = spark.read.parquet(path)
    M.classification_report(M.confusion_matrix(pred)).write.parquet(f"{feats.run_dir}/classification_report")
    return pred, feats.run_dir


def punctuality_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, save it and its report, and score the held-out bookings."""
    return _forest_predictions(spark, data_dir)[0]


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out bookings by actual and forest-predicted class."""
    return M.confusion_matrix(_forest_predictions(spark, data_dir)[0])


def forest_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the forest on held-out bookings (also written)."""
    _, run_dir = _forest_predictions(spark, data_dir)
    return spark.read.parquet(f"{run_dir}/classification_report")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each of the 13 features in the 30-tree forest,
    ranked: which booking properties drive the early / on-time / late split."""
    feats, _, _, model = train_forest(spark, data_dir, job="forest_importance")
    weights = model.featureImportances.toArray().tolist()  # one number per feature
    rows = sorted(zip(FEATURE_COLUMNS, weights), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(i + 1, name, float(w)) for i, (name, w) in enumerate(rows)],
        "rank int, feature string, importance double")


# --- hour sweep -----------------------------------------------------------------------------

def sweep_requests(feats: Features, classes) -> DataFrame:
    """Score every labelled booking at each hour 0..23 with the saved forest and shape it as a truck request.

    Bookings get their request columns before they are scored, so the matrices are
    never shuffled. The number of partitions is given, as it must suit the scoring
    and not the few bytes of a booking.
    """
    spark = feats.table.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    info = feats.labelled.select("id_1", F.struct(
        F.date_format("startdate", "yyyy-MM-dd").alias("plan_id"),
        F.col("id_1").cast("string").alias("truck_id"),
        F.col("duration_rounded").cast("int").alias("duration"),
        F.ceil(F.col("duration_rounded") / F.lit(60.0)).cast("int").alias("capacity"),
        F.hour("startdate").cast("int").alias("preferred_time")).alias("request"))
    bookings = feats.table.repartition(parts, "id_1").join(info, "id_1")
    forest = load_forest(spark, f"{feats.run_dir}/model", classes)
    return sweep_probabilities(bookings, forest, FEATURE_COLUMNS, "startdate_hour", 24,
                               keep=["request"]).select("request.*", "probabilities")


def hour_sweep_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled booking as a truck request with forest probabilities for every hour."""
    feats, _, classes, _ = train_forest(spark, data_dir, job="hour_sweep")
    path = f"{feats.run_dir}/requests"
    sweep_requests(feats, classes).write.parquet(path)
    return spark.read.parquet(path)


def dock_plan_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports to slot plans: features, forest, hour sweep, daily assignment.

    Each day is spread over as many docks as its bookings need. A booking longer
    than a whole dock day can't be placed; it is written to ``unplaced_bookings``.
    """
    from dockflow.operators.assignment import CELLS, split_over_docks
    from dockflow.plans.slots import run_slot_assignment
    feats, _, classes, _ = train_forest(spark, data_dir, job="dock_plan")
    req_path = f"{feats.run_dir}/requests"
    sweep_requests(feats, classes).write.parquet(req_path)
    requests = spark.read.parquet(req_path)
    (requests.where(F.col("capacity") > CELLS)
     .select("plan_id", "truck_id", "capacity", F.lit("needs more cells than a dock has").alias("reason"))
     .write.parquet(f"{feats.run_dir}/unplaced_bookings"))
    docks = split_over_docks(requests.where(F.col("capacity") <= CELLS))
    paths = run_slot_assignment(spark, docks, f"{feats.run_dir}/plans")
    return spark.read.parquet(paths["assignments"])


# --- DuckDB statements of the same results -------------------------------------------------

_TRAIN_NB_SQL = f"""
SELECT * FROM ({BOOKING_FEATURE_TABLE_SQL})
WHERE NOT (CAST(('0x' || substr(md5('42:' || CAST(id_1 AS VARCHAR)), 1, 8)) AS BIGINT)
           < {NB_TEST_SHARE} * 4294967296)
"""

NB_PARAMETERS_SQL = f"""
WITH t AS ({_TRAIN_NB_SQL}),
u AS (UNPIVOT (SELECT id_1, punctuality, {", ".join(f"CAST({c} AS DOUBLE) AS f{i + 1}" for i, c in enumerate(FEATURE_COLUMNS))} FROM t)
      ON {", ".join(f"f{i + 1}" for i in range(len(FEATURE_COLUMNS)))} INTO NAME feature VALUE x),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT var_pop(x) AS v FROM u GROUP BY feature)),
n AS (SELECT count(*) AS total FROM t)
SELECT CAST(punctuality AS INTEGER) AS class, CAST(substr(feature, 2) AS INTEGER) AS feature_position,
       count(*) / any_value(n.total) AS prior, avg(x) AS mean, var_pop(x) + any_value(eps.e) AS variance
FROM u, eps, n GROUP BY punctuality, feature
"""

_SPLIT_KNN_SQL = (f"CAST(('0x' || substr(md5('42:' || CAST(id_1 AS VARCHAR)), 1, 8)) AS BIGINT)"
                  f" < {KNN_TEST_SHARE} * 4294967296")
_DIST_SQL = " + ".join(f"(CAST(q.{c} AS DOUBLE) - t.{c}) * (CAST(q.{c} AS DOUBLE) - t.{c})"
                       for c in FEATURE_COLUMNS)

# Exact neighbours by comparing every held-out booking with every training booking.
KNN_PUNCTUALITY_SQL = f"""
WITH f AS (SELECT *, {_SPLIT_KNN_SQL} AS is_test FROM ({BOOKING_FEATURE_TABLE_SQL})),
d AS (SELECT q.id_1 AS qid, q.punctuality AS actual, t.id_1 AS tid, t.punctuality AS lab,
             {_DIST_SQL} AS d2
      FROM f q JOIN f t ON q.is_test AND NOT t.is_test),
top AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY qid ORDER BY d2, tid) <= 5),
votes AS (SELECT qid, actual, lab, count(*) AS n FROM top GROUP BY ALL)
SELECT qid AS id_1, CAST(actual AS INTEGER) AS actual, CAST(lab AS INTEGER) AS predicted
FROM votes QUALIFY row_number() OVER (PARTITION BY qid ORDER BY n DESC, lab) = 1
"""
