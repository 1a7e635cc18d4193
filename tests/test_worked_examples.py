"""Reports on small made-up tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from riskbeam.operators import feed_quality, gold, labels, scores

FEBRUARY, MARCH = "rf-2026.02.0", "rf-2026.03.0"


def day(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


#: A retried score, an exact repeat, a tie in time, null segments, and customers that only one version scores.
LOG = [
    (1, FEBRUARY, 10.0, 0.1, 0, day(2, 1), 0),
    (1, FEBRUARY, 20.0, 0.1, 1, day(2, 2), 0),
    (1, MARCH, 30.0, 0.1, 0, day(3, 1), 0),
    (2, FEBRUARY, 40.0, None, None, day(2, 1), None),
    (2, FEBRUARY, 40.0, None, None, day(2, 1), None),
    (2, MARCH, 40.0, 0.2, None, day(3, 1), 1),
    (3, MARCH, 50.0, 0.3, 2, day(3, 20), 0),
    (4, FEBRUARY, 55.0, 0.9, 3, day(2, 1), 1),
    (4, FEBRUARY, 60.0, 0.4, 0, day(2, 1), 1),
]
FILES = [
    (1, "core", "a.csv", 2, day(1, 2)),
    (2, "core", "a.csv", 3, day(1, 3, 12)),
    (3, "web", "b.csv", None, day(1, 2)),
    (4, "web", "c.csv", 1, day(1, 2)),
    (5, "web", "d.csv", 1, day(1, 2)),
]
FEED = [
    (1, 1, "2026-01-01T00:00:00Z"),
    (1, 2, "2026-01-01 12:00:00"),
    (2, 1, "2026-01-01 00:00:00"),
    (2, 2, "2026-01-01 00:00:00"),
    (2, 3, "2026-01-01 00:00:00"),
    (2, 3, "2026-01-01 00:00:00"),
    (3, 1, "2026-01-02 06:00:00"),
    (4, 1, "soon"),
    (4, 2, None),
    (9, 1, "2026-01-01 00:00:00"),
]


def rows(frame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def log(spark):
    columns = "customer_id long, model_version string, risk_score double, default_probability double, "
    return spark.createDataFrame(LOG, columns + "segment_id int, scored_at timestamp, observed_default int")


@pytest.fixture(scope="module")
def effective(log):
    return scores.effective_scores(log)


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "file_id long, source_system string, file_name string, declared_rows long, arrived_at timestamp")


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(FEED, "file_id long, line_no long, event_ts string")


def test_score_trend(effective):
    columns = ["customer_id", "model_version", "risk_score", "previous_version", "previous_score", "delta", "position"]
    assert rows(scores.score_trend(effective), *columns) == [
        (1, FEBRUARY, 20.0, None, None, None, 1),
        (1, MARCH, 30.0, FEBRUARY, 20.0, 10.0, 2),
        (2, FEBRUARY, 40.0, None, None, None, 1),
        (2, MARCH, 40.0, FEBRUARY, 40.0, 0.0, 2),
        (3, MARCH, 50.0, None, None, None, 1),
        (4, FEBRUARY, 60.0, None, None, None, 1),
    ]


def test_score_as_of_a_day(effective):
    found = rows(scores.score_asof(effective, "2026-03-15 00:00:00"), "customer_id", "model_version", "risk_score")
    assert found == [(1, MARCH, 30.0), (2, MARCH, 40.0), (4, FEBRUARY, 60.0)]


def test_segment_members_of_the_latest_version(log, effective):
    members = scores.segment_members(effective, scores.latest_version(log))
    assert rows(members, "customer_id", "segment_id", "risk_score") == [(1, 0, 30.0)]


def test_segment_transitions(effective):
    moves = scores.segment_transitions(effective, FEBRUARY, MARCH)
    assert rows(moves, "from_segment", "to_segment", "customers", "share") == [(1, 0, 1, 0.5), (None, None, 1, 0.5)]


def test_change_set(effective):
    columns = ["customer_id", "change", "old_risk_score", "new_risk_score", "old_segment_id", "new_segment_id"]
    assert rows(scores.serving_change_set(effective, FEBRUARY, MARCH), *columns) == [
        (1, "update", 20.0, 30.0, 1, 0),
        (3, "insert", None, 50.0, None, 2),
        (4, "delete", 60.0, None, 0, None),
    ]


def test_feed_reconciliation(feed, files):
    found = feed_quality.feed_reconciliation(feed, files)
    assert rows(found, "file_id", "declared_rows", "received_rows", "distinct_lines", "status") == [
        (1, 2, 2, 2, "match"),
        (2, 3, 4, 3, "repeated_lines"),
        (3, None, 1, 1, "undeclared"),
        (4, 1, 2, 2, "mismatch"),
        (5, 1, 0, 0, "missing"),
        (9, None, 1, 1, "unknown_file"),
    ]


def test_replayed_files(files):
    found = feed_quality.replayed_files(files)
    assert rows(found, "file_name", "deliveries", "first_file_id", "replay_hours") == [("a.csv", 2, 1, 36.0)]


def test_late_arrivals(feed, files):
    found = feed_quality.late_arrivals(feed, files)
    assert rows(found, "source_system", "event_date", "rows", "late_rows", "max_lag_hours") == [
        ("core", dt.date(2026, 1, 1), 6, 4, 60.0),
        ("web", dt.date(2026, 1, 2), 1, 0, -6.0),
    ]


def test_backfill_gaps(spark, log):
    customers = spark.createDataFrame([(i, i, 1.0) for i in (1, 3, 4, 5)], "customer_id long, transaction_count long, risk_score double")
    candidate = log.limit(1).selectExpr("5L AS customer_id", "'rf-2026.09.0-rc' AS model_version", *log.columns[2:])
    found = scores.score_backfill_gaps(customers, log.unionByName(candidate))
    assert [(r.customer_id, r.last_version) for r in found.orderBy("customer_id").collect()] == [(4, FEBRUARY), (5, None)]


def test_segment_stability(spark):
    segments = {1: [2, 2, None, 2, 1], 2: [None], 3: [0]}
    published = [(c, f"v{i}", s, day(1, i + 1)) for c, of in segments.items() for i, s in enumerate(of)]
    published.append((3, "v9-rc", 3, day(2, 1)))
    frame = spark.createDataFrame(published, "customer_id long, model_version string, segment_id int, scored_at timestamp")
    columns = ["customer_id", "versions", "kept", "segments", "current_segment"]
    assert rows(scores.segment_stability(frame), *columns) == [(1, 4, 2, 2, 1), (2, 0, 0, 0, None), (3, 1, 0, 1, 0)]


def test_memo_lengths(spark):
    memos = [(1, "café"), (1, ""), (1, None), (2, None), (9, " 東京 ")]  # file 9 is unknown
    feed = spark.createDataFrame(memos, "file_id long, memo string")
    manifest = spark.createDataFrame([(1, "web", 2), (2, "web", 1)], "file_id long, source_system string, schema_version int")
    found = feed_quality.memo_by_schema_version(feed, manifest)
    columns = ["source_system", "schema_version", "lines", "memo_lines", "avg_chars", "max_chars"]
    assert rows(found, *columns) == [("web", 1, 1, 0, None, None), ("web", 2, 3, 2, 2.0, 4), (None, None, 1, 1, 4.0, 4)]


def test_risk_drivers_and_ranking(spark):
    columns = "customer_id long, transaction_count long, total_amount double, late_payment_count long, avg_balance_ratio double, "
    customers = spark.createDataFrame(
        [(1, 4, 1.0, 1, 0.5, 0.0, 10.0, 30.5), (2, 0, 2.0, 3, None, 0.5, 90.0, None), (3, 1, 3.0, 0, 0.5, 0.0, 10.0, 30.5), (4, 1, 0.0, 0, 1.0, 1.0, 0.0, 62.0)],
        columns + "fraud_rate double, avg_velocity_24h double, risk_score double",
    )
    points = gold.risk_drivers(customers).orderBy("customer_id").collect()
    assert tuple(points[0]) == (1, 30.5, 17.0, 0.0, 5.5, 8.0, "balance")
    assert tuple(points[1]) == (2, None, None, pytest.approx(14.0), 22.0, 16.0, "late_payment")
    assert [(r["rank"], r.customer_id) for r in gold.top_risk_customers(customers, 2).collect()] == [(1, 4), (2, 1)]
    assert [r.customer_id for r in gold.gold_ordered(customers.orderBy("risk_score")).collect()] == [1, 2, 3, 4]


def test_score_bands(effective):
    columns = ["model_version", "band", "customers", "mean_probability", "observed", "default_rate"]
    assert rows(scores.risk_score_histogram(effective), *columns) == [
        (FEBRUARY, 2, 1, 0.1, 1, 0.0),
        (FEBRUARY, 4, 1, None, 0, None),
        (FEBRUARY, 6, 1, 0.4, 1, 1.0),
        (MARCH, 3, 1, 0.1, 1, 0.0),
        (MARCH, 4, 1, 0.2, 1, 1.0),
        (MARCH, 5, 1, 0.3, 1, 0.0),
    ]


def test_score_drift(effective):
    found = {r.bin: (r.from_share, r.to_share, r.contribution) for r in scores.score_drift_psi(effective, FEBRUARY, MARCH).collect()}
    third, lost = 1 / 3, (0.0001 - 1 / 3) * math.log(0.0003)
    assert len(found) == 10 and found[0] == (0.0, 0.0, 0.0) and found[4] == (third, third, 0.0)
    assert found[2] == (third, 0.0, pytest.approx(lost)) and found[3] == (0.0, third, pytest.approx(lost))


def test_label_rules(spark):
    nan = float("nan")
    measures = [  # amount, velocity, balance, late payments, income; fraud and default expected at limits of 100 and 20
        (100.1, 10, 0.67, 2, 50.0, 1, 1), (100.0, 10, 0.66, 2, 50.0, 0, 0), (200.0, 9, 0.9, 1, 19.9, 0, 0),
        (None, 10, None, 3, 19.9, 0, 1), (nan, 10, nan, 3, 20.0, 0, 0), (200.0, None, 0.9, None, 1.0, 0, 0),
    ]
    columns = "file_id long, line_no long, transaction_id long, amount double, velocity_24h long, balance_ratio double, late_payments long, income double"
    feed = spark.createDataFrame([(1, i, i, *m[:5]) for i, m in enumerate(measures)], columns)
    assert rows(labels.fraud_rule(feed, 100.0), "line_no", "fraud_rule") == [(i, m[5]) for i, m in enumerate(measures)]
    assert rows(labels.default_rule(feed, 20.0), "line_no", "default_rule") == [(i, m[6]) for i, m in enumerate(measures)]
