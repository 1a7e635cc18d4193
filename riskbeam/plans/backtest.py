"""The default classifier tested over time: trained on what was known, tested on what came after."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators.classifier import class1_probability, forest_fit
from riskbeam.operators.evaluation import confusion_metrics, exact_auc
from riskbeam.operators.gold import gold_aggregate
from riskbeam.session import materialize

COLUMNS = (
    "cutoff timestamp, train_rows bigint, train_defaults bigint, test_rows bigint, test_defaults bigint, "
    "precision double, recall double, auc_roc double"
)


def examples_at(silver: DataFrame, time: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """Gold of the rows known at ``time``, labelled by the outcomes that became known within ``horizon`` after it.

    Customers without a known row or without a later outcome are no examples.

    Args:
        silver: Silver rows with ``arrived_at``, when they became known; null means never.
    """
    known = gold_aggregate(silver.where(F.col("arrived_at") <= time)).drop("default_label")
    later = silver.where((F.col("arrived_at") > time) & (F.col("arrived_at") <= time + horizon))
    outcomes = later.where(F.col("default_label").isNotNull()).groupBy("customer_id").agg(F.max("default_label").alias("default_label"))
    return known.join(outcomes, "customer_id")


def backtest_risk_model(
    spark: SparkSession, silver: DataFrame, cutoffs: Sequence[dt.datetime], horizon: dt.timedelta, **settings
) -> DataFrame:
    """Per cutoff, fit the classifier on the examples one horizon earlier and test it on those at the cutoff.

    Training outcomes are therefore all known at the cutoff. Metrics are null
    when either set lacks a class. Each set of examples is built once, also
    where one cutoff's test set is the next one's training set.

    Args:
        silver: Silver rows with ``arrived_at``; read once per set of examples.
        cutoffs: times with a zone.
        settings: forest settings other than the usual ones.
    """
    sets: dict[dt.datetime, tuple[DataFrame, int, int]] = {}
    for time in sorted({t for cutoff in cutoffs for t in (cutoff - horizon, cutoff)}):
        examples = materialize(spark, examples_at(silver, time, horizon))
        sets[time] = (examples, *examples.agg(F.count(F.lit(1)), F.count_if(F.col("default_label") == 1)).first())
    rows = []
    for cutoff in cutoffs:
        (train, train_rows, train_defaults), (test, test_rows, test_defaults) = sets[cutoff - horizon], sets[cutoff]
        metrics = (None, None, None)
        if 0 < train_defaults < train_rows and 0 < test_defaults < test_rows:
            label = F.col("default_label").cast("int").alias("label")
            fit = forest_fit(train, train.select("customer_id", label, F.lit("train").alias("split")), **settings)
            scored = class1_probability(fit.model, test).select(F.lit(1).alias("all"), "probability", label)
            scored = materialize(spark, scored)
            confusion = confusion_metrics(scored, "all", "probability", "label").first()
            metrics = (confusion.precision, confusion.recall, exact_auc(scored, "all", "probability", "label").first().auc_roc)
        rows.append((cutoff, train_rows, train_defaults, test_rows, test_defaults, *metrics))
    return spark.createDataFrame(rows, COLUMNS)
