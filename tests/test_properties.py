"""Queries without an exact statement: tolerances, laws and round trips."""

from __future__ import annotations

import tempfile
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbeam.operators import reference_sql
from riskbeam.plans import jobs
from tests.conftest import MEDIUM, ODD, SMALL, duck, sql_rows


@pytest.mark.parametrize("tables", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_customer_count_within_two_percent(spark, tables):
    got = {r.source_system: r.customers for r in jobs.customer_count_approx(spark, tables).collect()}
    exact = duck(tables).execute(
        """
        SELECT coalesce(f.source_system, '<null>') AS s, count(DISTINCT t.customer_id) AS n
        FROM txn_feed t LEFT JOIN feed_files f ON f.file_id = t.file_id
        WHERE t.customer_id IS NOT NULL GROUP BY 1
        UNION ALL SELECT 'all', count(DISTINCT customer_id) FROM txn_feed WHERE customer_id IS NOT NULL
        """
    ).fetchall()
    for source, n in exact:
        estimate = got[None if source == "<null>" else source]
        assert abs(estimate - n) <= (2 if n < 100 else 0.02 * n), (source, estimate, n)
    assert len(got) == len(exact)


@pytest.mark.parametrize("tables", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_approximate_quantile_ranks(spark, tables):
    con = duck(tables)
    for row in jobs.global_quantiles_approx(spark, tables).collect():
        n, below, at_most = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {row.measure} < ?), count(*) FILTER (WHERE {row.measure} <= ?) "
            f"FROM txn_feed WHERE {row.measure} IS NOT NULL AND NOT isnan({row.measure})",
            [row.value, row.value],
        ).fetchone()
        target = row.level * n
        assert below - 0.001 * n - 1 <= target <= at_most + 0.001 * n + 1, (row, n, below, at_most)


def test_exact_quantiles_match_sql_on_skewed_values(spark):
    from riskbeam.operators.labels import exact_quantiles

    rng = np.random.default_rng(1)
    values = np.concatenate([np.full(5000, 7.0), rng.lognormal(3, 1, 4000), [np.nan] * 10])
    frame = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = exact_quantiles(frame, "x", [0.0, 0.15, 0.5, 0.97, 1.0], exact_limit=50, buckets=8)
    clean = np.sort(values[~np.isnan(values)])
    for q, value in got.items():
        assert value == pytest.approx(float(np.quantile(clean, q)), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("tables", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_approximate_medians(spark, tables):
    gold = sql_rows(tables, reference_sql("gold_aggregate")).set_index("customer_id")
    silver = sql_rows(tables, reference_sql("silver_clean"))
    got = jobs.customer_medians_approx(spark, tables).toPandas().set_index("customer_id")
    assert len(got) == len(gold)
    for customer, row in got.iterrows():
        values = silver.loc[silver.customer_id == customer, "income"].dropna().sort_values().to_numpy()
        if len(values) == 0:
            assert math.isnan(row.income_median) or row.income_median is None
        elif len(values) <= 100:
            assert row.income_median == pytest.approx(gold.loc[customer, "income"])
        else:
            # Tied values share every rank from their first to their last position.
            first = np.searchsorted(values, row.income_median, side="left")
            last = np.searchsorted(values, row.income_median, side="right") - 1
            target, slack = (len(values) - 1) / 2, max(1, 0.01 * len(values))
            assert first - slack <= target <= last + slack


def test_stratified_split_quotas_on_gold(spark):
    split = jobs.stratified_split(spark, SMALL).toPandas()
    gold = sql_rows(SMALL, reference_sql("gold_aggregate"))
    labelled = gold.default_label.notna().sum()
    assert len(split) == labelled
    assert (split.split == "test").sum() == math.ceil(labelled / 4)


def test_classifier_metrics_and_holdout(spark):
    metrics = jobs.train_risk_model(spark, MEDIUM).first()
    assert metrics.auc_roc > 0.7
    assert 0 <= metrics.precision <= 1 and 0 <= metrics.recall <= 1
    labelled = sql_rows(MEDIUM, reference_sql("gold_aggregate")).default_label.notna().sum()
    assert metrics.train_rows + metrics.test_rows == labelled
    assert metrics.test_rows == math.ceil(labelled / 4)
    holdout = jobs.default_probability(spark, MEDIUM)
    assert holdout.count() == metrics.test_rows
    assert holdout.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_segment_customers_laws(spark):
    segmented = jobs.segment_customers(spark, SMALL).toPandas().set_index("customer_id")
    gold = jobs.gold_aggregate(spark, SMALL).toPandas().set_index("customer_id")
    assert set(segmented.segment_id.unique()) <= {0, 1, 2, 3}
    assert len(segmented) == len(gold)
    shared = [c for c in gold.columns]
    assert segmented[shared].sort_index().equals(gold[shared].sort_index())
    centroids = jobs.kmeans_fit(spark, SMALL).toPandas()
    assert centroids.members.sum() == len(gold)
    assert list(centroids.segment_id) == sorted(centroids.segment_id)
    centers = [tuple(c) for c in centroids.sort_values("segment_id").center]
    assert centers == sorted(centers)


def test_saved_models_score_like_the_fitted_ones(spark):
    scored = jobs.score_with_saved_model(spark, SMALL).toPandas().set_index("customer_id")
    segmented = jobs.segment_customers(spark, SMALL).toPandas().set_index("customer_id")
    assert scored.segment_id.sort_index().equals(segmented.segment_id.sort_index())
    assert scored.default_probability.between(0, 1).all()


def test_metrics_log_has_seven_keyed_rows(spark):
    rows = jobs.metrics_log(spark, SMALL, run_id="test-run").collect()
    keys = sorted((r.model, r.metric) for r in rows)
    assert keys == sorted(
        [("classifier", m) for m in ("precision", "recall", "auc_roc", "train_rows", "test_rows")]
        + [("segmentation", "clusters"), ("segmentation", "silhouette_score")]
    )
    again = jobs.metrics_log(spark, SMALL, run_id="test-run").count()
    assert again == 7


def test_feature_importance_laws(spark):
    rows = jobs.feature_importance(spark, SMALL).collect()
    assert len(rows) == 9 and sorted(r.rank for r in rows) == list(range(1, 10))
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and min(r.importance for r in rows) >= 0


def test_medallion_run_counts_and_rerun(spark):
    first = {r.layer: (r.path, r.rows) for r in jobs.medallion_run(spark, SMALL).collect()}
    con = duck(SMALL)
    assert first["bronze"][1] == con.execute("SELECT count(*) FROM txn_feed").fetchone()[0]
    assert first["silver"][1] == len(sql_rows(SMALL, reference_sql("silver_clean")))
    assert first["gold"][1] == len(sql_rows(SMALL, reference_sql("gold_aggregate")))
    second = {r.layer: (r.path, r.rows) for r in jobs.medallion_run(spark, SMALL).collect()}
    assert {k: v[1] for k, v in first.items()} == {k: v[1] for k, v in second.items()}
    for layer in ("bronze", "silver", "gold"):
        a, b = spark.read.parquet(first[layer][0]), spark.read.parquet(second[layer][0])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    expected = jobs.gold_aggregate(spark, SMALL)
    assert spark.read.parquet(second["gold"][0]).exceptAll(expected).count() == 0


def test_silhouette_sample_equals_exact_when_all_points_fit(spark):
    exact = jobs.silhouette(spark, SMALL).first()
    sampled = jobs.silhouette_sampled(spark, SMALL).first()
    assert sampled.sample_points == exact.points
    assert sampled.silhouette_score == exact.silhouette_score


def test_enforce_schema_reports_extra_columns(spark):
    from riskbeam.operators import conform
    from riskbeam.sources.tables import read_feed, read_table

    contract = conform.load_contract(read_table(spark, SMALL, "column_contract"), "bronze")
    result = conform.enforce_schema(read_feed(spark, SMALL), contract)
    assert result.extra_columns == ["file_id", "line_no", "memo"] and result.missing_columns == []
    with pytest.raises(conform.SchemaMismatch):
        conform.enforce_schema(read_feed(spark, SMALL).drop("amount"), contract)
    allowed = conform.enforce_schema(read_feed(spark, SMALL).drop("amount"), contract, allow_missing=True)
    assert allowed.frame.where(F.col("amount").isNotNull()).count() == 0


def test_publication_rejects_rule_breakers_and_replaces_only_its_version(spark):
    import tempfile

    from riskbeam.plans import medallion

    # Made-up Gold rows: customer 2 has an amount too large for decimal(18,2),
    # customer 3 a missing income; customer 1 is valid.
    gold = spark.createDataFrame(
        [
            (1, 3, 30.0, 10.0, 2.0, 0, 0.25, 0.0, 0, 50000.0, 40.0, 12.5),
            (2, 1, 1e17, 1e17, 1.0, 0, 0.1, 0.0, 0, 40000.0, 30.0, 8.0),
            (3, 2, 20.0, 10.0, 3.0, 1, 0.5, 0.0, 1, None, 50.0, 20.0),
        ],
        "customer_id bigint, transaction_count bigint, total_amount double, avg_amount double, "
        "avg_velocity_24h double, late_payment_count bigint, avg_balance_ratio double, fraud_rate double, "
        "default_label bigint, income double, age double, risk_score double",
    )
    segments = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "customer_id bigint, segment_id int")
    out = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    first = medallion.publish_scores(spark, gold, segments, "v1", "2026-04-01 00:00:00", out)
    assert [r.customer_id for r in first.collect()] == [1]
    rejects = {r.customer_id: r.reasons for r in spark.read.parquet(f"{out}/score_rejects").collect()}
    assert rejects == {2: ["range:avg_amount", "range:total_amount"], 3: ["not_null:income"]}
    medallion.publish_scores(spark, gold.where("customer_id = 1"), segments, "v2", "2026-04-02 00:00:00", out)
    again = medallion.publish_scores(spark, gold.where("customer_id = 1").withColumn("risk_score", F.lit(99.0)), segments, "v1", "2026-04-03 00:00:00", out)
    assert [float(r.risk_score) for r in again.collect()] == [99.0]
    medallion.publish_scores(spark, gold.where("customer_id = 1"), segments, "2026.10", "2026-04-03 00:00:00", out)
    current = medallion.current_versions(spark, out, again.schema)
    assert sorted((r.model_version, float(r.risk_score)) for r in current.collect()) == [("2026.10", 12.5), ("v1", 99.0), ("v2", 12.5)]
    rejected = medallion.publish_scores(spark, gold.where("customer_id = 2"), segments, "v1", "2026-04-04 00:00:00", out)
    assert rejected.count() == 0
    assert {r.model_version for r in medallion.current_versions(spark, out, again.schema).collect()} == {"2026.10", "v2"}


def test_first_publication_may_be_all_rejects(spark):
    from riskbeam.plans import medallion

    # A made-up Gold row without an income.
    gold = spark.sql(
        "SELECT 3L customer_id, 2L transaction_count, 20.0D total_amount, 10.0D avg_amount, 3.0D avg_velocity_24h, "
        "1L late_payment_count, 0.5D avg_balance_ratio, 0.0D fraud_rate, 1L default_label, "
        "CAST(NULL AS double) income, 50.0D age, 20.0D risk_score"
    )
    segments = spark.createDataFrame([(3, 2)], "customer_id bigint, segment_id int")
    out = tempfile.mkdtemp(prefix="publish-", dir="/tmp")
    assert medallion.publish_scores(spark, gold, segments, "v1", "2026-04-01 00:00:00", out).count() == 0


def test_conform_turns_bad_values_null_and_can_keep_extras(spark):
    from riskbeam.operators import conform

    contract = [
        conform.ContractColumn("age", "bigint"),
        conform.ContractColumn("amount", "decimal", precision=6, scale=2),
        conform.ContractColumn("event_ts", "timestamp_ntz"),
        conform.ContractColumn("model_version", "string", max_length=3),
    ]
    # Made-up delivered text: one readable row and one with every value broken.
    rows = spark.createDataFrame(
        [("41", "12.5", "2026-01-02T03:04:05+01:00", "v1", "x"), ("abc", "123456.78", "31/02/2026", "v100", "y")],
        "age string, amount string, event_ts string, model_version string, note string",
    )
    result = conform.enforce_schema(rows, contract, allow_extra=True)
    assert result.extra_columns == ["note"] and result.missing_columns == []
    good, bad = sorted(result.frame.collect(), key=lambda r: r.note)
    assert (good.age, float(good.amount), good.event_ts.hour, good.model_version) == (41, 12.5, 2, "v1")
    assert (bad.age, bad.amount, bad.event_ts, bad.model_version) == (None, None, None, None)
    assert result.frame.columns == ["age", "amount", "event_ts", "model_version", "note"]
