"""Repeat-buyer jobs over ``repeat_train`` and ``repeat_candidates``.

The flow is: distinct labelled pairs -> 70:30 split by key hash -> one-hot
features fitted on the training rows -> optional class thinning -> a
classifier -> accuracy on the untouched test rows, reported beside the test
majority share (the accuracy of always predicting the larger class).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import commerce, ml
from dunlin.operators.numbering import staged
from dunlin.session import checkpoint_root, run_folder
from dunlin.sources.tables import read_table
from dunlin.sources.text_sinks import delimited, write_lines

log = logging.getLogger(__name__)


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.labelled_pairs(read_table(spark, tables_dir, "repeat_train"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = ml.SPLIT_SEED) -> DataFrame:
    """Every distinct labelled pair with its split, 'train' (about 70%) or 'test'."""
    return ml.split_pairs(pairs(spark, tables_dir), seed)


def resample_class_ratio(spark: SparkSession, tables_dir: str, ratio: float = 1.0,
                         seed: int = ml.RESAMPLE_SEED) -> DataFrame:
    """The training rows thinned to ``ratio`` positives per negative."""
    train = train_test_split(spark, tables_dir).filter(F.col("split") == "train").drop("split")
    return ml.resample_class_ratio(train, ratio, seed)


def merchant_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: distinct labelled pairs, repeat buyers among them and their share."""
    return (pairs(spark, tables_dir).groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).cast("long").alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("pairs")))


MERCHANT_REPEAT_RATE_SQL = """
SELECT merchant_id, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS repeat_buyers,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS repeat_rate
FROM (SELECT DISTINCT user_id, age_range, gender, merchant_id, label FROM repeat_train) t
GROUP BY merchant_id"""


class Prepared:
    """Split and fitted feature encoder, with the training rows counted per feature vector: all (``pairs``), or those kept at each ratio."""

    def __init__(self, spark: SparkSession, tables_dir: str, seed: int = ml.SPLIT_SEED, ratios=()):
        checkpoint_root(spark)
        split = staged(train_test_split(spark, tables_dir, seed), "split-pairs")
        train = split.filter(F.col("split") == "train").drop("split")
        self.test = split.filter(F.col("split") == "test").drop("split")
        self.encoder = ml.fit_features(train)
        self.kept = {ratio: f"kept_{place}" for place, ratio in enumerate(ratios)}
        counts = ml.class_counts(train) if ratios else None
        self.train = ml.feature_groups(self.encoder, train, {"pairs": F.lit(True)} | {
            name: ml.kept_at_ratio(ratio, counts) for ratio, name in self.kept.items()})


def _save(model: PipelineModel, path: str, mode: str) -> None:
    writer = model.write()
    (writer.overwrite() if mode == "overwrite" else writer).save(path)


def _single_model(spark: SparkSession, tables_dir: str, algorithm: str,
                  model_dir: str | None, mode: str = "error") -> DataFrame:
    prep = Prepared(spark, tables_dir)
    model = ml.fit(prep.train, algorithm, weight="pairs")
    predictions = staged(ml.predict(model, prep.encoder.transform(prep.test))
                         .select("user_id", "merchant_id", "label", "prediction"), "predictions")
    target = (model_dir or run_folder(spark, f"{algorithm}_model")).rstrip("/")
    _save(PipelineModel(stages=[*prep.encoder.stages, model]), target, mode)
    report = ml.accuracy_report(predictions).select(F.lit(algorithm).alias("algorithm"), "*")
    report.write.mode(mode).json(f"{target}/test_accuracy")
    row = report.first()
    log.info("%s: test accuracy %.4f, majority share %.4f over %d rows",
             algorithm, row["accuracy"] or 0.0, row["majority_share"] or 0.0, row["rows"])
    return predictions


def logistic_repeat_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          mode: str = "error") -> DataFrame:
    """Held-out predictions of a logistic regression; the fitted pipeline is saved."""
    return _single_model(spark, tables_dir, "logistic", model_dir, mode)


def svm_repeat_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     mode: str = "error") -> DataFrame:
    """Held-out predictions of a linear SVM; the fitted pipeline is saved."""
    return _single_model(spark, tables_dir, "svm", model_dir, mode)


def naive_bayes_repeat_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                             mode: str = "error") -> DataFrame:
    """Held-out predictions of a multinomial naive Bayes; the fitted pipeline is saved."""
    return _single_model(spark, tables_dir, "naive_bayes", model_dir, mode)


def random_forest_repeat_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                               mode: str = "error") -> DataFrame:
    """Held-out predictions of a random forest; the fitted pipeline is saved."""
    return _single_model(spark, tables_dir, "random_forest", model_dir, mode)


def holdout_accuracy(spark: SparkSession, tables_dir: str, algorithm: str = "logistic") -> DataFrame:
    """Test accuracy of one trained classifier beside the test majority share."""
    prep = Prepared(spark, tables_dir)
    predictions = ml.predict(ml.fit(prep.train, algorithm, weight="pairs"), prep.encoder.transform(prep.test))
    return ml.accuracy_report(predictions).select(F.lit(algorithm).alias("algorithm"), "*")


def buyer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded features of every labelled and candidate pair.

    The encoder is fitted on the training split. ``feature_slots`` lists the
    active positions of the one-hot vector (one per feature), the compact
    form of ``features``.
    """
    prep_split = train_test_split(spark, tables_dir)
    encoder = ml.fit_features(prep_split.filter(F.col("split") == "train"))
    candidates = (read_table(spark, tables_dir, "repeat_candidates").distinct()
                  .withColumn("label", F.lit(None).cast("int")).withColumn("split", F.lit("candidate")))
    encoded = encoder.transform(prep_split.unionByName(candidates))
    sizes = ml.slot_counts(encoder)
    offsets = [sum(sizes[:k]) for k in range(len(sizes))]
    slots = F.array(*[(F.col(f"{c}_idx") + off).cast("int") for c, off in zip(ml.FEATURE_COLUMNS, offsets)])
    return encoded.select("user_id", "merchant_id", "age_range", "gender", "split",
                          slots.alias("feature_slots"), F.lit(sum(sizes)).alias("feature_width"))


def _sweep(prep: Prepared, algorithms, workers: int = 4):
    # Ratio by ratio, so that fits which run at the same time are of different algorithms.
    settings = [(a, r) for r in prep.kept for a in algorithms]
    test = ml.feature_groups(prep.encoder, prep.test, {"pairs": F.lit(True)})

    def run(setting):
        algorithm, ratio = setting
        kept = prep.kept[ratio]
        train = prep.train.filter(F.col(kept) > 0)
        rows = train.agg(F.sum(kept)).first()[0] or 0
        model = ml.fit(train, algorithm, weight=kept)
        report = ml.accuracy_report(ml.predict(model, test), weight="pairs").first()
        return algorithm, float(ratio), rows, float(report["accuracy"]), float(report["majority_share"]), model

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(run, settings))


SWEEP_SCHEMA = "algorithm string, ratio double, train_rows bigint, accuracy double, majority_share double"


def class_ratio_sweep(spark: SparkSession, tables_dir: str, algorithms=ml.ALGORITHMS,
                      ratios=ml.SWEEP_RATIOS) -> DataFrame:
    """Test accuracy of each algorithm trained at each class ratio (40 rows by default).

    Encoding and splitting happen once; every model reuses them. Fits run a
    few at a time as concurrent Spark jobs.
    """
    results = _sweep(Prepared(spark, tables_dir, ratios=ratios), algorithms)
    return spark.createDataFrame([r[:5] for r in results], SWEEP_SCHEMA)


def repeat_buyer_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     mode: str = "error") -> DataFrame:
    """Compare classifiers, keep the most accurate, and predict every candidate pair.

    Writes under ``out_dir`` (a run folder under the checkpoint root when not
    given): ``accuracy`` (the sweep table), ``predictions`` (text lines
    ``user_id,merchant_id,prediction``) and ``model`` (the chosen pipeline).
    """
    root = (out_dir or run_folder(spark, "repeat_buyer_job")).rstrip("/")
    prep = Prepared(spark, tables_dir, ratios=ml.SWEEP_RATIOS)
    results = _sweep(prep, ml.ALGORITHMS)
    order = {a: k for k, a in enumerate(ml.ALGORITHMS)}
    best = max(results, key=lambda r: (r[3], -order[r[0]], -r[1]))
    log.info("chosen model: %s at ratio %.1f, test accuracy %.4f (majority share %.4f)", *best[:2], best[3], best[4])
    spark.createDataFrame([r[:5] for r in results], SWEEP_SCHEMA).write.mode(mode).parquet(f"{root}/accuracy")
    chosen = PipelineModel(stages=[*prep.encoder.stages, best[5]])
    _save(chosen, f"{root}/model", mode)
    candidates = read_table(spark, tables_dir, "repeat_candidates").distinct()
    scored = staged(ml.predict_repeat_buyers(chosen, candidates.select("user_id", "merchant_id", "age_range", "gender")), "scored")
    write_lines(scored, delimited("user_id", "merchant_id", "prediction"), f"{root}/predictions",
                ["user_id", "merchant_id"], mode)
    return scored


def pair_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled and unlabelled pair once, with the buyer's logged behaviour at the merchant and elsewhere."""
    unlabelled = read_table(spark, tables_dir, "repeat_candidates").withColumn("label", F.lit(None).cast("int"))
    known = read_table(spark, tables_dir, "repeat_train").unionByName(unlabelled).groupBy("user_id", "merchant_id").agg(F.max("label").alias("label"))
    return commerce.pair_behaviour(known, read_table(spark, tables_dir, "user_log"))


PAIR_BEHAVIOUR_SQL = """
WITH p AS (SELECT user_id, merchant_id, max(label) AS label FROM (
             SELECT user_id, merchant_id, label FROM repeat_train UNION ALL SELECT user_id, merchant_id, NULL FROM repeat_candidates)
           GROUP BY ALL),
l AS (SELECT user_id, merchant_id, action, CAST(timezone('UTC', event_time) AS DATE) AS d FROM user_log WHERE action IN ('0', '1', '2', '3')),
b AS (SELECT user_id, merchant_id, count(*) FILTER (WHERE action = '0') AS views, count(*) FILTER (WHERE action = '1') AS carts,
             count(*) FILTER (WHERE action = '2') AS purchases, count(*) FILTER (WHERE action = '3') AS follows,
             count(DISTINCT d) AS active_days FROM l GROUP BY ALL),
u AS (SELECT user_id, count(*) AS n FROM l WHERE action = '2' GROUP BY ALL),
m AS (SELECT merchant_id, count(DISTINCT user_id) AS n FROM l WHERE action = '2' GROUP BY ALL)
SELECT p.user_id, p.merchant_id, label, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(purchases, 0) AS purchases,
       coalesce(follows, 0) AS follows, coalesce(active_days, 0) AS active_days, coalesce(u.n, 0) AS user_purchases, coalesce(m.n, 0) AS merchant_buyers
FROM p LEFT JOIN b ON p.user_id = b.user_id AND p.merchant_id = b.merchant_id
LEFT JOIN u ON p.user_id = u.user_id LEFT JOIN m ON p.merchant_id = m.merchant_id"""
