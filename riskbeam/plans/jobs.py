"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their declared schemas, applies the
operators and returns the result DataFrame without collecting it, so the
caller decides whether to show, count or write it.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.expressions import parse_event_time
from riskbeam.operators import (
    calibration,
    classifier,
    conform,
    drift,
    evaluation,
    explanation,
    features,
    feed_quality,
    gold,
    history,
    labels,
    markets,
    scores,
    segments,
    serving,
    silver,
    vintages,
)
from riskbeam.plans import backtest, medallion, modeling, release
from riskbeam.session import job_dir, materialize, use_utc
from riskbeam.sources.tables import read_feed, read_feed_files, read_score_log, read_table

# Instant at which layer freshness is measured unless the caller gives one.
DEFAULT_AS_OF = "2026-04-01 00:00:00"
# Publication instant used when a job publishes scores without being given one.
DEFAULT_SCORED_AT = "2026-04-01 00:00:00"


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_feed(spark, tables_dir), read_feed_files(spark, tables_dir)


def _tables_of(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where a job keeps tables that later runs over the same input tables replace."""
    return job_dir(spark, job, f"table-{zlib.crc32(tables_dir.encode()):08x}")


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_clean(*_feed(spark, tables_dir))


def _silver_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written to the shared folder, for jobs that read it more than once."""
    return medallion.write_layer(silver_table(spark, tables_dir), job_dir(spark, "silver"))


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return medallion.gold_of(silver_table(spark, tables_dir))


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed, every row and column as stored, read with its declared schema."""
    use_utc(spark)
    return read_feed(spark, tables_dir)


def parse_event_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's delivered event time text and its parsed UTC instant."""
    use_utc(spark)
    feed = read_feed(spark, tables_dir)
    return feed.select("file_id", "line_no", "event_ts", parse_event_time("event_ts").alias("event_time"))


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivered row of each transaction id."""
    return silver.dedup_first_seen(*_feed(spark, tables_dir))


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver table of the feed."""
    return silver_table(spark, tables_dir)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row Silver drops, with the reason, written to a quarantine table and read back."""
    rejects = silver.quarantine_rejects(*_feed(spark, tables_dir))
    return medallion.write_layer(rejects, job_dir(spark, "quarantine"))


def bronze_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five delivered lines."""
    return silver.bronze_preview(*_feed(spark, tables_dir))


def append_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as two delivery batches split at 2026-02-15, sequenced."""
    return silver.append_batch(*_feed(spark, tables_dir))


def gold_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold table: one row per customer with the risk score."""
    return gold_table(spark, tables_dir)


def gold_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold table in ascending customer order."""
    return gold.gold_ordered(gold_aggregate(spark, tables_dir))


def top_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 riskiest customers."""
    return gold.top_risk_customers(gold_table(spark, tables_dir))


def customer_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer median income and age from bounded-memory sketches."""
    return gold.customer_medians_approx(_silver_once(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids whose delivered copies disagree, and the differing fields."""
    use_utc(spark)
    return feed_quality.duplicate_conflicts(read_feed(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared versus received lines for every delivered file."""
    return feed_quality.feed_reconciliation(*_feed(spark, tables_dir))


def replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names delivered more than once."""
    use_utc(spark)
    return feed_quality.replayed_files(read_feed_files(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arriving more than a day after their event, per source and event day."""
    return feed_quality.late_arrivals(*_feed(spark, tables_dir))


def customer_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per source system and overall."""
    return feed_quality.customer_count_approx(*_feed(spark, tables_dir))


def velocity_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered against recomputed 24-hour velocity of every timed Silver row."""
    return feed_quality.velocity_recheck(silver_table(spark, tables_dir))


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud and default label rates per transaction and per customer."""
    silver_rows = _silver_once(spark, tables_dir)
    return feed_quality.label_prevalence(silver_rows, gold.gold_aggregate(silver_rows))


def layer_quality(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows, retention and freshness of the Bronze, Silver and Gold layers."""
    bronze, silver_rows = read_feed(spark, tables_dir), _silver_once(spark, tables_dir)
    return feed_quality.layer_quality(bronze, silver_rows, gold.gold_aggregate(silver_rows), as_of)


def global_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.97 amount and 0.15 income quantiles of the whole feed."""
    use_utc(spark)
    return labels.global_quantiles(spark, read_feed(spark, tables_dir))


def global_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount and income quantiles at the standard levels."""
    use_utc(spark)
    return labels.global_quantiles_approx(read_feed(spark, tables_dir))


def fraud_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based fraud label of every feed line."""
    use_utc(spark)
    feed = read_feed(spark, tables_dir)
    q = labels.exact_quantiles(feed, "amount", [labels.FRAUD_AMOUNT_QUANTILE])[labels.FRAUD_AMOUNT_QUANTILE]
    return labels.fraud_rule(feed, q)


def default_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based default label of every feed line."""
    use_utc(spark)
    feed = read_feed(spark, tables_dir)
    q = labels.exact_quantiles(feed, "income", [labels.DEFAULT_INCOME_QUANTILE])[labels.DEFAULT_INCOME_QUANTILE]
    return labels.default_rule(feed, q)


def enforce_schema(spark: SparkSession, tables_dir: str, layer: str = "bronze") -> DataFrame:
    """The raw feed conformed to the layer's column contract; extra and missing columns are reported in a table."""
    use_utc(spark)
    contract = conform.load_contract(read_table(spark, tables_dir, "column_contract"), layer)
    conformed = conform.enforce_schema(read_feed(spark, tables_dir), contract)
    conform.column_report(spark, conformed).write.parquet(job_dir(spark, "column_report"))
    return conformed.frame


def _effective(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scores.effective_scores(read_score_log(spark, tables_dir))


def effective_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One effective published score per customer and model version."""
    return _effective(spark, tables_dir)


def threshold_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 default decisions of the published probabilities at 0.5."""
    return evaluation.threshold_decision(_effective(spark, tables_dir))


def precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each published version against observed defaults."""
    return evaluation.precision_recall(_effective(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each published version against observed defaults."""
    return evaluation.roc_auc(_effective(spark, tables_dir))


def model_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's metrics against the champion version."""
    return evaluation.model_compare(_effective(spark, tables_dir))


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which versions meet the approval thresholds in force when scored."""
    use_utc(spark)
    log = read_score_log(spark, tables_dir)
    thresholds = read_table(spark, tables_dir, "approval_thresholds")
    return evaluation.promotion_gate(log, scores.effective_scores(log), thresholds)


def score_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's published score as of 2026-03-15."""
    return scores.score_asof(_effective(spark, tables_dir))


def score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's scores from version to version."""
    return scores.score_trend(_effective(spark, tables_dir))


def segment_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in segment 0 of the most recently published version."""
    use_utc(spark)
    log = read_score_log(spark, tables_dir)
    return scores.segment_members(scores.effective_scores(log), scores.latest_version(log))


def segment_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment moves between the February and March versions."""
    return scores.segment_transitions(_effective(spark, tables_dir))


def serving_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving table after merging every released version, applied in time order."""
    effective = _effective(spark, tables_dir)
    released = effective.where(~F.col("model_version").endswith(scores.CANDIDATE_SUFFIX))
    return modeling.upsert_serving(spark, released, _tables_of(spark, "serving_upsert", tables_dir))


def serving_change_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the February and March versions."""
    return scores.serving_change_set(_effective(spark, tables_dir))


def score_drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-score drift between the February and March versions."""
    return scores.score_drift_psi(_effective(spark, tables_dir))


def risk_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and default rates per version and risk band."""
    return scores.risk_score_histogram(_effective(spark, tables_dir))


def _gold_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold checkpointed to the shared folder for jobs that read it repeatedly."""
    return materialize(spark, gold_table(spark, tables_dir))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-feature array and integer label per Gold customer."""
    return features.feature_matrix(gold_table(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of the nine features per Gold customer."""
    return features.standardize(features.feature_matrix(_gold_once(spark, tables_dir)))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, class-stratified 75/25 split of labelled Gold customers."""
    return features.stratified_split(features.feature_matrix(_gold_once(spark, tables_dir)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training split."""
    matrix = features.feature_matrix(_gold_once(spark, tables_dir))
    return features.class_weights(features.stratified_split(matrix))


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted forest, one row per tree."""
    fit = classifier.forest_fit(_gold_once(spark, tables_dir))
    return classifier.forest_summary(spark, fit)


def default_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every holdout customer."""
    gold_rows = _gold_once(spark, tables_dir)
    return classifier.default_probability(gold_rows, classifier.forest_fit(gold_rows))


def train_risk_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Holdout precision, recall, ROC area and split sizes of the forest.

    The metrics are also appended to the shared metrics log under a new run
    id, and the fitted model is kept at ``model_path`` when one is given.
    """
    metrics, _ = classifier.train_risk_model(_gold_once(spark, tables_dir), model_path=model_path)
    metrics = materialize(spark, metrics)
    run_id = f"train-{uuid.uuid4().hex[:12]}"
    modeling.append_metrics(spark, modeling.long_metrics(run_id, "classifier", metrics), modeling.metrics_root(spark))
    return metrics


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine features ranked by forest importance."""
    return classifier.feature_importance(spark, classifier.forest_fit(_gold_once(spark, tables_dir)))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four centroids of the standardized Gold features, best of ten starts."""
    gold_rows = _gold_once(spark, tables_dir)
    model = segments.fit_segments(gold_rows)
    modeling.segmentation_model(model).write().save(job_dir(spark, "kmeans_fit"))
    return segments.centroid_table(spark, segments.scaled_points(gold_rows, model), model)


def _stored_segments(spark: SparkSession, tables_dir: str) -> segments.SegmentModel:
    return segments.load_segment_model(read_table(spark, tables_dir, "segment_models"))


def segment_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest centroid of the latest stored segmentation model per customer."""
    model = _stored_segments(spark, tables_dir)
    return segments.segment_assign(gold_table(spark, tables_dir), model)


def _stored_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    model = _stored_segments(spark, tables_dir)
    points = segments.assign(segments.scaled_points(_gold_once(spark, tables_dir), model), model)
    return (
        points.select(F.col("customer_id").alias("id"), F.col("segment_id").alias("segment"), F.col("scaled").alias("vec")),
        model.k,
    )


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of the latest stored segmentation over all customers."""
    points, k = _stored_points(spark, tables_dir)
    return segments.silhouette(spark, points, k)


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the latest stored segmentation from a 20,000-point sample."""
    points, k = _stored_points(spark, tables_dir)
    return segments.silhouette_sampled(spark, points, k)


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, risk, behaviour and default rate per stored segment."""
    gold_rows = _gold_once(spark, tables_dir)
    return segments.segment_profile(gold_rows, segments.segment_assign(gold_rows, _stored_segments(spark, tables_dir)))


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with fitted segment ids; the segmented table and metrics are written too."""
    segmented, _, _ = modeling.segment_customers(
        spark, _gold_once(spark, tables_dir), out_dir=job_dir(spark, "segment_customers")
    )
    return segmented


def metrics_log(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Both models' metrics of one run, appended to the shared metrics log."""
    gold_rows = _gold_once(spark, tables_dir)
    classifier_metrics, _ = classifier.train_risk_model(gold_rows)
    _, segmentation_metrics, _ = modeling.segment_customers(spark, gold_rows)
    rows = modeling.long_metrics(run_id, "classifier", classifier_metrics).unionByName(
        modeling.long_metrics(run_id, "segmentation", segmentation_metrics)
    )
    return modeling.append_metrics(spark, rows, modeling.metrics_root(spark))


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold customers scored by the classifier and segmentation after a save and reload."""
    return modeling.save_and_score(spark, _gold_once(spark, tables_dir), job_dir(spark, "saved_models"))


def serving_contract(spark: SparkSession, tables_dir: str, scored_at: str = DEFAULT_SCORED_AT) -> DataFrame:
    """Gold shaped into the 14 typed serving columns."""
    return serving.serving_contract(gold_table(spark, tables_dir), scored_at=scored_at)


def serving_violations(spark: SparkSession, tables_dir: str, scored_at: str = DEFAULT_SCORED_AT) -> DataFrame:
    """Gold rows that would break the serving table's rules."""
    return serving.serving_violations(serving.serving_input(gold_table(spark, tables_dir), scored_at=scored_at))


def publish_scores(
    spark: SparkSession,
    tables_dir: str,
    model_version: str = serving.DEFAULT_MODEL_VERSION,
    scored_at: str = DEFAULT_SCORED_AT,
    serving_url: str | None = None,
) -> DataFrame:
    """Publish one version of Gold scores with stored segments; rejects kept aside."""
    gold_rows = _gold_once(spark, tables_dir)
    model = _stored_segments(spark, tables_dir)
    assigned = segments.segment_assign(gold_rows, model)
    return medallion.publish_scores(
        spark, gold_rows, assigned, model_version, scored_at, job_dir(spark, "publish_scores", "tables"), serving_url
    )


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze, Silver and Gold of the feed, replacing those of the last run, and report each layer."""
    feed, files = _feed(spark, tables_dir)
    return medallion.medallion_run(spark, feed, files, _tables_of(spark, "medallion", tables_dir))


def retention_purge(spark: SparkSession, tables_dir: str, cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    """Write the layers without transactions from before the cutoff and report what each still holds."""
    feed, files = _feed(spark, tables_dir)
    return medallion.retention_purge(spark, feed, files, cutoff, _tables_of(spark, "retention", tables_dir))


def withdraw_files(spark: SparkSession, tables_dir: str, files: list[int] | None = None) -> DataFrame:
    """Rebuild Silver and Gold without faulty files and list the customers whose figures change.

    Without ``files``, those go whose line count contradicts the manifest.
    """
    feed, manifest = _feed(spark, tables_dir)
    if files is None:
        faulty = feed_quality.feed_reconciliation(feed, manifest).where(F.col("status") == "mismatch").select("file_id")
    else:
        faulty = spark.createDataFrame([(f,) for f in files], "file_id long")
    return medallion.withdraw_files(feed, manifest, faulty, _tables_of(spark, "withdrawal", tables_dir))


def release_risk_model(
    spark: SparkSession, tables_dir: str, model_version: str = serving.DEFAULT_MODEL_VERSION, release_date: str = "2026-04-01"
) -> DataFrame:
    """Train both models and publish their scores only if every approved threshold is met."""
    thresholds = read_table(spark, tables_dir, "approval_thresholds")
    out_dir = _tables_of(spark, "releases", tables_dir)
    return release.release_risk_model(spark, _gold_once(spark, tables_dir), thresholds, model_version, release_date, out_dir)


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every score with a known outcome and the customer's features as known when it was published."""
    return history.point_in_time_training_set(silver.silver_with_files(*_feed(spark, tables_dir)), _effective(spark, tables_dir))


def restate_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose total changes once each transaction counts with its last valid amount."""
    return history.restate_corrections(*_feed(spark, tables_dir), silver_table(spark, tables_dir))


def score_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered files behind each customer's Gold row, with the rows and amount each gave."""
    feed, files = _feed(spark, tables_dir)
    return history.score_lineage(silver.silver_with_files(feed, files), files)


def feature_drift(spark: SparkSession, tables_dir: str, baseline: str = "2026-01", current: str = "2026-03") -> DataFrame:
    """How far each model feature's distribution over customers moved between two months."""
    return drift.feature_drift(_silver_once(spark, tables_dir), baseline, current)


def exposure_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, customers, fraud and default rates by country and channel, with subtotals."""
    return markets.exposure_by_market(silver_table(spark, tables_dir))


def model_bias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default and error rates of each version's decisions, per age band and per country."""
    return markets.model_bias_report(_effective(spark, tables_dir), _silver_once(spark, tables_dir))


def risk_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points that balance, fraud, late payments and velocity add to each customer's risk score."""
    return gold.risk_drivers(gold_table(spark, tables_dir))


def score_backfill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold customers whom the latest released score version misses."""
    return scores.score_backfill_gaps(gold_table(spark, tables_dir), read_score_log(spark, tables_dir))


def segment_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each customer's segment stayed the same from one released version to the next."""
    return scores.segment_stability(_effective(spark, tables_dir))


def memo_by_schema_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a memo, and memo lengths, per source system and schema version."""
    return feed_quality.memo_by_schema_version(*_feed(spark, tables_dir))


def default_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon customers default after their first transaction, per starting month."""
    return vintages.default_vintages(_silver_once(spark, tables_dir))


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published default probabilities corrected to the default rates observed for their version."""
    return calibration.calibrate_probabilities(_effective(spark, tables_dir))


def backtest_risk_model(
    spark: SparkSession,
    tables_dir: str,
    cutoffs: Sequence[str] = ("2026-02-01", "2026-02-15", "2026-03-01", "2026-03-15"),
    horizon_days: int = 14,
) -> DataFrame:
    """The default classifier, trained on what was known at each cutoff (UTC) and tested on later defaults."""
    silver_rows = medallion.write_layer(silver.silver_with_files(*_feed(spark, tables_dir)), job_dir(spark, "backtest"))
    times = [dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc) for cutoff in cutoffs]
    return backtest.backtest_risk_model(spark, silver_rows, times, dt.timedelta(days=horizon_days))


def explain_default_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the nine features adds to or takes from a customer's predicted probability of default."""
    gold_rows = _gold_once(spark, tables_dir)
    return explanation.explain_default_probability(
        gold_rows, classifier.forest_fit(gold_rows), job_dir(spark, "explained_forest")
    )
