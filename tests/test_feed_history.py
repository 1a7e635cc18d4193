"""History, drift, market, retention and release jobs on small made-up feeds, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskbeam.operators import drift, feed_quality, gold, history, markets, silver
from riskbeam.plans import jobs, medallion
from riskbeam.sources.snapshots import read_snapshot, replace_table
from riskbeam.sources.tables import FEED_SCHEMA

FEBRUARY, MARCH = "rf-2026.02.0", "rf-2026.03.0"


def day(month: int, number: int) -> dt.datetime:
    return dt.datetime(2026, month, number, tzinfo=dt.timezone.utc)


def line(file_id, line_no, transaction_id, customer_id, amount, income=None, age=None, channel="card", country="DE", **more):
    fraud, default, event = more.get("fraud"), more.get("default"), more.get("event", "2026-01-05 00:00:00")
    return (file_id, line_no, transaction_id, customer_id, amount, income, age, channel, country, None, None, None, fraud, default, event, None)


def rows(frame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)


@pytest.fixture(scope="module")
def files(spark):
    """File 3 is a replay of file 1; file 9 is in no manifest."""
    manifest = [(1, "core", "a.csv", day(1, 10)), (2, "web", "b.csv", day(2, 1)), (3, "core", "a.csv", day(2, 20)), (4, "web", "c.csv", day(2, 25))]
    return spark.createDataFrame(manifest, "file_id long, source_system string, file_name string, arrived_at timestamp")


@pytest.fixture(scope="module")
def feed(spark):
    lines = [
        line(1, 1, 1, 7, 10.0, income=100.0, age=30),
        line(1, 2, 2, 7, 5.0, income=900.0),
        line(1, 3, 3, 8, 4.0),
        line(2, 1, 4, 7, 20.0, income=300.0, age=50),
        line(2, 2, 1, 7, 12.0),  # corrects transaction 1
        line(2, 3, 3, 8, float("nan")),  # corrects nothing
        line(3, 1, 1, 7, 10.0, income=100.0, age=30),  # the replay undoes no correction
        line(4, 1, 2, 99, -3.0),  # corrects transaction 2 to 0, for the customer first named
        line(4, 2, 5, 7, 1.0, income=500.0, age=70),
        line(9, 1, 6, 7, 1000.0),
        line(9, 2, None, 8, 2.5),
    ]
    return spark.createDataFrame(lines, FEED_SCHEMA)


def scores(spark, *published):
    columns = "customer_id long, model_version string, default_probability double, scored_at timestamp, observed_default long"
    return spark.createDataFrame(list(published), columns)


def test_training_rows_hold_only_what_was_known(spark, feed, files):
    published = scores(
        spark,
        (7, FEBRUARY, 0.1, day(2, 1), 0),  # file 2 arrived at this very time
        (7, MARCH, 0.1, day(3, 1), 1),
        (7, "early", 0.1, day(1, 9), 1),
        (7, "unknown outcome", 0.1, day(1, 20), None),
        (55, MARCH, 0.1, day(3, 1), 0),
    )
    known = silver.silver_with_files(feed, files)
    columns = ["customer_id", "model_version", "label", "transaction_count", "total_amount", "avg_amount", "income", "age"]
    found = history.point_in_time_training_set(known, published)
    assert rows(found, *columns) == [
        (55, MARCH, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (7, "early", 1, 0, 0.0, 0.0, 0.0, 0.0),
        (7, FEBRUARY, 0, 3, 35.0, 35 / 3, 300.0, 40.0),
        (7, MARCH, 1, 4, 36.0, 9.0, 400.0, 50.0),
    ]
    before_march = silver.silver_with_files(feed.where("file_id < 4"), files)
    again = history.point_in_time_training_set(before_march, published).where(F.col("model_version") == FEBRUARY)
    assert rows(again) == rows(found.where(F.col("model_version") == FEBRUARY))


def test_last_valid_amounts_restate_totals(feed, files):
    found = history.restate_corrections(feed, files, silver.silver_clean(feed, files))
    assert rows(found, "customer_id", "corrected_transactions", "first_seen_total", "restated_total") == [(7, 2, 1036.0, 1033.0)]


def test_lineage_adds_up_to_gold(feed, files):
    found = history.score_lineage(silver.silver_with_files(feed, files), files)
    assert rows(found, "customer_id", "file_id", "file_name", "silver_rows", "amount") == [
        (7, 1, "a.csv", 2, 15.0),
        (7, 2, "b.csv", 1, 20.0),
        (7, 4, "c.csv", 1, 1.0),
        (7, 9, None, 1, 1000.0),
        (8, 1, "a.csv", 1, 4.0),
        (8, 9, None, 1, 2.5),
    ]


def test_distribution_gaps(spark):
    values = lambda *pairs: spark.createDataFrame([(f, float(v)) for f, v in pairs], "feature string, value double")
    old = values(("x", 1), ("x", 2), ("y", 1), ("y", 1), ("z", 4), *(("w", i) for i in range(100)))
    new = values(("x", 2), ("x", 3), ("y", 1), *(("w", i + 25) for i in range(100)))
    gaps = {r.feature: r.ks_distance for r in drift.distribution_gaps(old, new).collect()}
    assert gaps == {"x": 0.5, "y": 0.0, "z": None, "w": pytest.approx(0.25)}
    assert {r.feature: r.ks_distance for r in drift.distribution_gaps(new, old).collect()} == gaps


def test_months_end_at_midnight_utc(spark):
    times = [dt.datetime(2026, 1, 31, 23, 59, tzinfo=dt.timezone.utc), day(2, 1), day(3, 1), None]
    frame = spark.createDataFrame([(t,) for t in times], "event_ts timestamp")
    assert [drift.month_of(frame, m).count() for m in ("2026-01", "2026-02", "2026-03", "2026-04")] == [1, 1, 1, 0]
    assert {r.baseline_customers for r in drift.feature_drift(silver_of(spark, []), "2026-01", "2026-02").collect()} == {0}


def silver_of(spark, lines):
    none = spark.createDataFrame([], "file_id long, arrived_at timestamp")
    return silver.silver_clean(spark.createDataFrame(lines, FEED_SCHEMA), none)


def test_exposure_by_market(spark):
    lines = [
        line(1, 1, 1, 1, 10.0, country=" de ", channel="CARD", fraud=1),
        line(1, 2, 2, 1, 5.0, country="DE\t", channel="cash", fraud=0, default=1),
        line(1, 3, 3, 2, 1.0, country="DE", channel="card"),
        line(1, 4, 4, 2, 2.0, country=" ", channel="card", fraud=0),
    ]
    found = markets.exposure_by_market(silver_of(spark, lines))
    assert rows(found) == sorted(
        [
            ("country_channel", "DE", "card", 2, 2, 11.0, 1.0, None),
            ("country_channel", "DE", "cash", 1, 1, 5.0, 0.0, 1.0),
            ("country_channel", None, "card", 1, 1, 2.0, 0.0, None),
            ("country", "DE", None, 3, 2, 16.0, 0.5, 1.0),
            ("country", None, None, 1, 1, 2.0, 0.0, None),
            ("channel", None, "card", 3, 2, 13.0, 0.5, None),
            ("channel", None, "cash", 1, 1, 5.0, 0.0, 1.0),
            ("total", None, None, 4, 2, 18.0, 1 / 3, 1.0),
        ],
        key=repr,
    )


def test_model_bias_report(spark):
    lines = [line(1, i, i, customer, 1.0, age=age, country=country) for i, (customer, age, country) in enumerate(
        [(1, 39, "FR"), (1, 39, "de"), (1, 39, " DE"), (1, 39, "FR "), (2, 31, ""), (2, 31, "FR"), (3, None, None)]
    )]
    published = scores(
        spark, (1, MARCH, 0.5, day(3, 1), 1), (2, MARCH, 0.9, day(3, 1), 0), (3, MARCH, 0.1, day(3, 1), 0),
        (4, MARCH, 0.2, day(3, 1), 1), (1, FEBRUARY, None, day(2, 1), 1), (2, FEBRUARY, 0.4, day(2, 1), None),
    )
    assert rows(markets.model_bias_report(published, silver_of(spark, lines))) == sorted(
        [
            (MARCH, "age_band", "30", 2, 0.5, 1.0, 1.0, 1.0),
            (MARCH, "age_band", None, 2, 0.5, 0.0, 0.0, 0.0),
            (MARCH, "country", "DE", 1, 1.0, 1.0, 1.0, None),
            (MARCH, "country", "FR", 1, 0.0, 1.0, None, 1.0),
            (MARCH, "country", None, 2, 0.5, 0.0, 0.0, 0.0),
        ],
        key=repr,
    )


def test_duplicate_conflicts(spark):
    nan = float("nan")
    lines = [
        line(1, 1, 1, 1, 10.0), line(2, 1, 1, 1, 12.0, country="FR"), line(3, 1, 1, 1, 10.0),
        line(1, 2, 2, 1, nan), line(2, 2, 2, 1, nan), line(1, 3, None, 1, 1.0), line(1, 4, None, 1, 2.0),
    ]
    found = feed_quality.duplicate_conflicts(spark.createDataFrame(lines, FEED_SCHEMA))
    assert rows(found, "transaction_id", "copies", "versions", "fields") == [(1, 3, 2, ["amount", "country"])]


def test_label_prevalence(spark):
    cleaned = silver_of(spark, [line(1, 1, 1, 1, 1.0, fraud=1), line(1, 2, 2, 1, 1.0, fraud=0, default=1), line(1, 3, 3, 2, 1.0)])
    found = feed_quality.label_prevalence(cleaned, gold.gold_aggregate(cleaned))
    assert rows(found, "level", "label", "total", "positives", "unknown", "rate") == [
        ("customer", "default_label", 2, 1, 1, 1.0),
        ("customer", "fraud_flag", 2, 1, 1, 1.0),
        ("transaction", "default_label", 3, 1, 2, 1.0),
        ("transaction", "fraud_flag", 3, 1, 1, 0.5),
    ]


def test_expiry_takes_all_copies_of_a_transaction(spark, files, tmp_path):
    lines = [
        line(1, 1, 1, 1, 1.0, event="2026-02-03"),
        line(2, 1, 1, 1, 1.0, event="2026-01-31T23:59:59Z"),  # its other copies go too
        line(1, 2, 2, 1, 1.0, event="2026-02-01 00:00:00"),
        line(1, 3, 3, 2, 1.0, event="N/A"),
        line(1, 4, None, 2, 1.0, event="2026-01-01"),
        line(1, 5, None, 3, 1.0, event="2026-02-09"),
        line(1, 5, None, 3, 1.0, event="2026-02-09"),
    ]
    purge = lambda feed: rows(medallion.retention_purge(spark, feed, files, "2026-02-01 00:00:00", str(tmp_path)))
    start = day(2, 1).replace(tzinfo=None)
    purged = purge(spark.createDataFrame(lines, FEED_SCHEMA))
    assert [r[:3] for r in purged] == [("bronze", 7, 4), ("gold", 2, 3), ("silver", 4, 3)] and {r[3].replace(tzinfo=None) for r in purged} == {start}
    left = read_snapshot(spark, os.path.join(tmp_path, "bronze"))
    assert sorted(r.line_no for r in left.collect()) == [2, 3, 5, 5]
    assert all(before == after for _, before, after, _ in purge(left))


def test_replaced_tables(spark, tmp_path):
    root = str(tmp_path / "table")
    assert read_snapshot(spark, root) is None
    first = replace_table(spark.range(5), root)
    same = replace_table(spark.range(5).repartition(3), root)
    assert (first.path, first.count) == (same.path, same.count) and len(os.listdir(os.path.join(root, "snapshots"))) == 1
    os.makedirs(os.path.join(root, "snapshots", f"{2:012d}"))  # left by an interrupted run
    grown = replace_table(read_snapshot(spark, root).union(spark.range(5, 7)), root)
    assert grown.path != first.path and read_snapshot(spark, root).count() == 7 and first.rows.count() == 5
    assert replace_table(spark.range(0), root).count == 0 and read_snapshot(spark, root).count() == 0


def thresholds(spark, *entries):
    return spark.createDataFrame([(*e, dt.date(*d)) for *e, d in entries], "model_family string, metric string, min_value double, effective_from date")
