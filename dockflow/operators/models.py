"""Classifiers over the booking feature table, and their evaluation.

* Gaussian naive Bayes is one aggregate: ``rollup(label)`` gives per-class
  means and population variances and, in the same pass, the overall variances
  that set the smoothing term. The fitted parameters (3 classes x 13 features)
  are folded into the scoring expression as literals, so scoring is a plain
  projection.
* Trees and forests are ``pyspark.ml`` estimators. Classes seen in training
  are mapped to indices 0..k-1 and back; a class unseen in training gets
  probability 0.
* Confusion matrices and reports are small aggregates over (actual, predicted).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = (-1, 0, 1)
PROBABILITY_COLUMNS = {-1: "p_minus1", 0: "p_0", 1: "p_1"}
NB_SMOOTHING = 1e-9


def seen_classes(train: DataFrame, label: str = "label") -> list[int]:
    """Sorted distinct labels of the training rows (at most the 3 classes)."""
    return sorted(r[0] for r in train.select(label).distinct().collect())


def to_index(label: Column, classes: Sequence[int]) -> Column:
    expr = None
    for i, c in enumerate(classes):
        expr = (F.when(label == c, F.lit(float(i))) if expr is None
                else expr.when(label == c, F.lit(float(i))))
    return expr


def from_index(index: Column, classes: Sequence[int]) -> Column:
    expr = None
    for i, c in enumerate(classes):
        expr = (F.when(index == float(i), F.lit(c)) if expr is None
                else expr.when(index == float(i), F.lit(c)))
    return expr.cast("int")


# --- Gaussian naive Bayes -------------------------------------------------------------------

def nb_fit(train: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """(class, feature_position, prior, mean, variance) from one rollup aggregate.

    variance = population variance within the class + 1e-9 x the largest
    population variance of any feature over all training rows.
    """
    aggs = [F.count("*").alias("__n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"__m{i}"), F.var_pop(f).alias(f"__v{i}")]
    stats = train.rollup(label).agg(*aggs, F.grouping(label).alias("__all"))
    overall = stats.where(F.col("__all") == 1).select(
        F.col("__n").alias("__total"),
        F.greatest(*[F.col(f"__v{i}") for i in range(len(features))]).alias("__maxvar"))
    per_class = stats.where(F.col("__all") == 0)
    longform = per_class.select(
        F.col(label).cast("int").alias("class"), "__n",
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("feature_position"),
                                     F.col(f"__m{i}").alias("mean"),
                                     F.col(f"__v{i}").alias("var"))
                            for i in range(len(features))])).alias("s"))
    # The overall row is a single row; joining on a constant key keeps it a plain equi-join.
    joined = (longform.withColumn("__k", F.lit(1))
              .join(overall.withColumn("__k", F.lit(1)), "__k"))
    return joined.select(
        "class", F.col("s.feature_position").alias("feature_position"),
        (F.col("__n") / F.col("__total")).alias("prior"),
        F.col("s.mean").alias("mean"),
        (F.col("s.var") + F.lit(NB_SMOOTHING) * F.col("__maxvar")).alias("variance"))


def nb_scores(params: list[dict], features: Sequence[str]) -> dict[int, Column]:
    """Log joint likelihood per class as column expressions of the features."""
    by_class: dict[int, dict] = {}
    for p in params:
        by_class.setdefault(p["class"], {"prior": p["prior"], "f": {}})["f"][p["feature_position"]] = p
    scores = {}
    for c, entry in sorted(by_class.items()):
        s = F.lit(math.log(entry["prior"]))
        for pos, f in enumerate(features, start=1):
            mean, var = entry["f"][pos]["mean"], entry["f"][pos]["variance"]
            s = s + F.lit(-0.5 * math.log(2 * math.pi * var)) - \
                (F.col(f) - F.lit(mean)) ** 2 / F.lit(2 * var)
        scores[c] = s
    return scores


def nb_predict(test: DataFrame, params: list[dict], features: Sequence[str],
               keep: Sequence[str] = ("id_1", "label")) -> DataFrame:
    """Predicted class (highest score, ties to the smaller class) and probabilities."""
    scores = nb_scores(params, features)
    classes = sorted(scores)
    scored = test.select(*keep, *[scores[c].alias(f"__s{i}") for i, c in enumerate(classes)])
    top = F.greatest(*[F.col(f"__s{i}") for i in range(len(classes))])
    scored = scored.withColumn("__top", top)
    denom = sum((F.exp(F.col(f"__s{i}") - F.col("__top")) for i in range(len(classes))), F.lit(0.0))
    predicted = None
    for i, c in enumerate(classes):
        cond = F.col(f"__s{i}") == F.col("__top")
        predicted = F.when(cond, F.lit(c)) if predicted is None else predicted.when(cond, F.lit(c))
    probs = []
    for c in CLASSES:
        if c in classes:
            i = classes.index(c)
            probs.append((F.exp(F.col(f"__s{i}") - F.col("__top")) / denom).alias(PROBABILITY_COLUMNS[c]))
        else:
            probs.append(F.lit(0.0).alias(PROBABILITY_COLUMNS[c]))
    return scored.select(*keep, predicted.cast("int").alias("predicted"), *probs)


# --- MLlib trees ----------------------------------------------------------------------------

def assemble(df: DataFrame, features: Sequence[str], out: str = "features_vec") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


#: Training rows that one task keeps in memory, with their numbers of draws for each tree.
ROWS_PER_TASK = 250_000


def spread(train: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``train`` in enough partitions that none holds many more than ``rows_per_task`` rows.

    A written table has few files for its rows, as they take few bytes there; the
    fit keeps them unpacked. Tables that fit one task stay as they are.
    """
    parts = math.ceil(train.count() / rows_per_task)
    if parts <= 1:
        return train
    return train.repartition(max(parts, train.sparkSession.sparkContext.defaultParallelism))


def fit_tree_model(train: DataFrame, features: Sequence[str], classes: Sequence[int],
                   forest: bool, seed: int = 42, max_depth: int = 10, num_trees: int = 30,
                   max_bins: int = 32, max_memory_mb: int = 1024):
    """Fit a Gini tree or forest on the label indices of ``classes``.

    ``max_memory_mb`` lets each pass over the data split more nodes at once and
    ``cacheNodeIds`` keeps each row's node between passes; neither changes the
    fitted model, only the number of passes.
    """
    data = assemble(spread(train), features).withColumn("__idx", to_index(F.col("label"), classes))
    speed = {"maxMemoryInMB": max_memory_mb, "cacheNodeIds": True}
    if forest:
        est = RandomForestClassifier(featuresCol="features_vec", labelCol="__idx", numTrees=num_trees,
                                     featureSubsetStrategy="sqrt", impurity="gini", seed=seed,
                                     maxDepth=max_depth, maxBins=max_bins, **speed)
    else:
        est = DecisionTreeClassifier(featuresCol="features_vec", labelCol="__idx", impurity="gini",
                                     seed=seed, maxDepth=max_depth, maxBins=max_bins, **speed)
    return est.fit(data)


def class_chances(model, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``chances``: the probability of each class that the model was fitted on, in their order."""
    return model.transform(assemble(df.select(*keep, *features), features)).select(
        *keep, vector_to_array("probability").alias("chances"))


def tree_predict(model, df: DataFrame, features: Sequence[str], classes: Sequence[int],
                 keep: Sequence[str] = ("id_1", "label")) -> DataFrame:
    """Predicted class and per-class probabilities (0 for classes unseen in training)."""
    scored = model.transform(assemble(df.select(*keep, *[f for f in features if f not in keep]),
                                      features))
    probs = vector_to_array("probability")
    cols = []
    for c in CLASSES:
        if c in classes:
            cols.append(probs[classes.index(c)].alias(PROBABILITY_COLUMNS[c]))
        else:
            cols.append(F.lit(0.0).alias(PROBABILITY_COLUMNS[c]))
    return scored.select(*keep, from_index(F.col("prediction"), classes).alias("predicted"), *cols)


# --- Evaluation -----------------------------------------------------------------------------

def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """(actual, predicted, count) over the sorted union of labels, zero cells included.

    The label set is bounded by the class domain, so it is collected and the
    grid is built from it; the counts are an aggregate.
    """
    spark = pred.sparkSession
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count("*").alias("count"))
    labels = sorted({r[0] for r in pred.select(F.col(actual).alias("l"))
                     .union(pred.select(F.col(predicted).alias("l"))).distinct().collect()
                     if r[0] is not None})
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels],
                                 T.StructType([T.StructField("actual", T.IntegerType()),
                                               T.StructField("predicted", T.IntegerType())]))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, then accuracy, macro and
    weighted averages; 0/0 gives 0."""
    per_label = (confusion
                 .select(F.col("actual").alias("l"), F.col("count").alias("as_actual"),
                         F.lit(0).alias("as_pred"),
                         F.when(F.col("actual") == F.col("predicted"), F.col("count"))
                          .otherwise(F.lit(0)).alias("tp"))
                 .unionByName(confusion.select(F.col("predicted").alias("l"), F.lit(0).alias("as_actual"),
                                               F.col("count").alias("as_pred"), F.lit(0).alias("tp")))
                 .groupBy("l").agg(F.sum("as_actual").alias("support"), F.sum("as_pred").alias("npred"),
                                   F.sum("tp").alias("tp")))
    p = _safe_div(F.col("tp"), F.col("npred"))
    r = _safe_div(F.col("tp"), F.col("support"))
    rows = per_label.select(F.col("l").cast("string").alias("label"), p.alias("precision"),
                            r.alias("recall"), F.col("support").cast("bigint").alias("support"), "tp")
    rows = rows.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall")))
    totals = rows.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"))
    def row(label: str, precision: Column, recall: Column, f1: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        F.col("n").alias("support"))
    summary = totals.select(F.explode(F.array(
        row("accuracy", F.lit(None), F.lit(None), _safe_div(F.col("correct"), F.col("n"))),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")))).alias("s"))
    return (rows.select("label", "precision", "recall", "f1", "support")
            .unionByName(summary.select("s.*").select(
                "label", "precision", "recall", "f1", F.col("support").cast("bigint"))))
