"""Hand-worked cases for event-time parsing, Silver, Gold and batch sequencing."""

from __future__ import annotations

import datetime as dt

from riskbeam.plans import jobs
from tests.conftest import ODD


def test_parse_event_time_forms(spark):
    from riskbeam.functions.expressions import parse_event_time

    cases = [
        ("2026-01-02 03:04:05", dt.datetime(2026, 1, 2, 3, 4, 5)),
        (" 2026-01-02T03:04:05Z ", dt.datetime(2026, 1, 2, 3, 4, 5)),
        ("\t2026-01-02 03:04:05\n", dt.datetime(2026, 1, 2, 3, 4, 5)),
        ("2026-01-02T03:04:05+02:00", dt.datetime(2026, 1, 2, 1, 4, 5)),
        ("2026-01-02T03:04:05.25-01:30", dt.datetime(2026, 1, 2, 4, 34, 5, 250000)),
        ("2026-01-02", dt.datetime(2026, 1, 2)),
        ("2026-02-31", None),
        ("2026-13-01 00:00:00", None),
        ("2026-01-01 25:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("31/02/2026 25:61", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in cases]


def _golden(spark):
    # Made-up rows for the test: each one exercises one cleaning rule.
    ts = "2026-01-01T02:00:00+02:00"
    rows = [
        (1, 1, 1, 10, 100.0, 1000.0, 30, 4, 1, 0.25, 1, 0, ts),
        (1, 2, 1, 10, 999.0, 1000.0, 30, 4, 1, 0.25, 1, 0, ts),
        (1, 3, 2, 10, -5.0, 3000.0, 41, -3, 0, 0.5, 0, 1, "junk"),
        (1, 4, 3, 20, None, 500.0, 60, 1, 0, 0.1, 0, 0, ts),
        (1, 5, 3, 20, 50.0, 500.0, 60, 1, 0, 0.1, 0, 0, ts),
        (1, 6, 4, None, 10.0, 500.0, 60, 1, 0, 0.1, 0, 0, ts),
        (1, 7, 5, 30, 50.0, 0.0, 50, 40, 5, 1.0, 1, 1, ts),
        (1, 8, 6, 40, 20.0, None, None, None, None, None, 0, 0, ts),
        (1, 9, None, 50, 10.0, 100.0, 25, 0, 0, 3.0, 0, 0, ts),
        (1, 10, None, 50, 70.0, 100.0, 25, 0, 0, 3.0, 0, 0, ts),
    ]
    feed = spark.createDataFrame(
        [(f, l, t, c, a, i, g, "card", "US", v, lp, b, ff, d, e, None) for f, l, t, c, a, i, g, v, lp, b, ff, d, e in rows],
        "file_id bigint, line_no bigint, transaction_id bigint, customer_id bigint, amount double, income double, "
        "age bigint, channel string, country string, velocity_24h bigint, late_payments bigint, "
        "balance_ratio double, fraud_flag bigint, default_label bigint, event_ts string, memo string",
    )
    files = spark.createDataFrame(
        [(1, "card_switch", "f1", dt.datetime(2026, 1, 2), 10, 1)],
        "file_id bigint, source_system string, file_name string, arrived_at timestamp, declared_rows bigint, schema_version int",
    )
    return feed, files


def test_golden_silver_and_gold(spark):
    from riskbeam.operators import gold, silver

    feed, files = _golden(spark)
    silver_rows = {r.transaction_id: r for r in silver.silver_clean(feed, files).collect()}
    assert sorted(silver_rows, key=lambda x: (x is None, x)) == [1, 2, 5, 6, None]
    assert silver_rows[2].amount == 0 and silver_rows[2].velocity_24h == 0 and silver_rows[2].event_ts is None
    assert silver_rows[5].amount_to_income == 10 and silver_rows[5].risk_velocity_interaction == 80
    assert silver_rows[6].amount_to_income is None and silver_rows[6].risk_velocity_interaction is None
    assert silver_rows[1].event_ts == dt.datetime(2026, 1, 1)
    g = {r.customer_id: r for r in gold.gold_aggregate(silver.silver_clean(feed, files)).collect()}
    assert sorted(g) == [10, 30, 40, 50]
    assert (g[10].transaction_count, g[10].total_amount, g[10].income, g[10].age, g[10].risk_score) == (2, 100, 2000, 35.5, 39.35)
    assert g[30].risk_score == 100 and g[50].risk_score == 102 and g[50].transaction_count == 0
    assert g[40].risk_score is None and g[40].late_payment_count == 0
    rejects = silver.quarantine_rejects(feed, files)
    reasons = sorted((r.line_no, r.reason) for r in rejects.collect())
    assert reasons == [(2, "duplicate"), (4, "missing_amount"), (5, "duplicate"), (6, "missing_customer"), (10, "duplicate")]


def test_rounding_half_even(spark):
    from riskbeam.functions.expressions import round_half_even

    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.55, 0.57, 1.01]


def test_quarantine_accounts_for_every_row(spark):
    feed_rows = jobs.bronze_scan(spark, ODD).count()
    assert jobs.silver_clean(spark, ODD).count() + jobs.quarantine_rejects(spark, ODD).count() == feed_rows


def test_results_ignore_partitioning(spark):
    from riskbeam.operators import gold, silver
    from riskbeam.sources.tables import read_feed, read_feed_files

    feed, files = read_feed(spark, ODD), read_feed_files(spark, ODD)
    a = gold.gold_aggregate(silver.silver_clean(feed, files))
    b = gold.gold_aggregate(silver.silver_clean(feed.repartition(13), files))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_batch_sequences_unknown_files_last(spark):
    from riskbeam.operators import silver
    from riskbeam.sources.tables import FEED_SCHEMA

    # Made-up deliveries: files 8 and 9 are missing from the manifest, and
    # line 2 of file 1 was delivered twice.
    rows = [(f, l, 100 * f + l) + (None,) * 13 for f, l in [(1, 1), (1, 2), (2, 1), (9, 1), (9, 2), (8, 1), (1, 2)]]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    files = spark.createDataFrame(
        [(1, "a", "x", dt.datetime(2026, 1, 1), 2, 1), (2, "a", "y", dt.datetime(2026, 3, 1), 1, 1)],
        "file_id bigint, source_system string, file_name string, arrived_at timestamp, declared_rows bigint, schema_version int",
    )
    got = sorted((r.seq, r.batch, r.file_id, r.line_no) for r in silver.append_batch(feed, files).collect())
    assert got == [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 2), (4, 2, 2, 1), (5, 2, 8, 1), (6, 2, 9, 1), (7, 2, 9, 2)]


def test_gold_from_merged_partials_equals_gold(spark):
    from pyspark.sql import functions as F

    from riskbeam.operators import gold, silver
    from riskbeam.sources.tables import read_feed, read_feed_files

    rows = silver.silver_clean(read_feed(spark, ODD), read_feed_files(spark, ODD))
    halves = [rows.where(F.col("transaction_id") % 2 == 0), rows.where((F.col("transaction_id") % 2 != 0) | F.col("transaction_id").isNull())]
    partials = halves[0].transform(gold.gold_partials).unionByName(halves[1].transform(gold.gold_partials))
    incomes = gold.value_counts(halves[0], "income").unionByName(gold.value_counts(halves[1], "income"))
    ages = gold.value_counts(halves[0], "age").unionByName(gold.value_counts(halves[1], "age"))
    merged = gold.gold_from_partials(partials, incomes, ages)
    direct = gold.gold_aggregate(rows)
    assert merged.exceptAll(direct).count() == 0 and direct.exceptAll(merged).count() == 0


def test_exact_medians_match_spark_median_on_a_hot_key(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from riskbeam.operators.medians import exact_medians

    # Made-up values: key 1 is hot, with many distinct values and a far
    # outlier that squeezes almost everything into one value bucket.
    rng = np.random.default_rng(0)
    rows = [(1, float(v)) for v in rng.normal(size=5000)] + [(1, 1e9), (1, None)]
    rows += [(2, float(v)) for v in rng.integers(0, 5, 12)] + [(3, 7.0), (4, None), (None, 1.0)]
    frame = spark.createDataFrame(rows, "k bigint, x double")
    got = exact_medians(frame, "k", "x", "m", buckets=16)
    expected = frame.where(F.col("k").isNotNull()).groupBy("k").agg(F.median("x").alias("m")).where(F.col("m").isNotNull())
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    weighted = exact_medians(
        spark.createDataFrame([(1, 1.0, 3), (1, 5.0, 1), (2, 2.0, 2), (2, 4.0, 2)], "k bigint, v double, n bigint"),
        "k", "v", "m", weight="n",
    )
    assert sorted(tuple(r) for r in weighted.collect()) == [(1, 1.0), (2, 3.0)]
