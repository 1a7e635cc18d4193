"""Withdrawn files, default vintages and calibrated probabilities, with rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbeam.operators import reference_sql
from riskbeam.operators.calibration import calibrate_probabilities
from riskbeam.operators.gold import gold_aggregate
from riskbeam.operators.silver import SILVER_COLUMNS, silver_clean, silver_with_files
from riskbeam.operators.vintages import default_vintages
from riskbeam.plans import jobs, medallion
from riskbeam.plans.backtest import backtest_risk_model, examples_at
from riskbeam.session import shared_dir
from riskbeam.sources.snapshots import read_snapshot
from riskbeam.sources.tables import read_feed, read_feed_files
from tests.conftest import MEDIUM, ODD, SMALL, duck

SCORES = "customer_id long, model_version string, default_probability double, observed_default long"


def calibrated(spark, rows):
    result = calibrate_probabilities(spark.createDataFrame(rows, SCORES)).collect()
    return {(r.model_version, r.customer_id): r.calibrated_probability for r in result}


def test_calibration_pools_neighbours_and_interpolates(spark):
    rows = [(1, "a", 0.1, 0), (2, "a", 0.2, 1), (3, "a", 0.3, 0), (4, "a", 0.4, 1)]
    rows += [(5, "a", 0.15, None), (6, "a", 0.01, None), (7, "a", 0.9, None), (8, "a", None, 1), (9, "a", float("nan"), 1)]
    found = calibrated(spark, [*rows, (1, "no outcomes", 0.5, None)])
    expected = {1: 0, 2: 0.5, 3: 0.5, 4: 1, 5: 0.25, 6: 0, 7: 1}
    assert found == pytest.approx({("a", k): v for k, v in expected.items()} | {("no outcomes", 1): None})
    assert calibrated(spark, []) == {}


def test_calibration_over_many_ranges_keeps_its_laws(spark):
    rng = np.random.default_rng(3)
    p = np.where(rng.random(6000) < 0.3, 0.25, rng.random(6000).round(4))  # a third of all scores are equal
    y = (rng.random(6000) < p / 3).astype(int)
    found = calibrated(spark, [(i, "a", float(a), int(b)) for i, (a, b) in enumerate(zip(p, y))])
    values = np.array([found["a", i] for i in range(6000)])
    assert values.mean() == pytest.approx(y.mean())
    assert (np.diff(values[np.argsort(p, kind="stable")]) >= 0).all()
    pools = [[a, 1, b] for a, b in sorted(zip(p, y))]
    levels = {a: [0, 0] for a in sorted(set(p))}
    for a, _, b in pools:
        levels[a][0] += 1
        levels[a][1] += b
    size, total = np.array(list(levels.values())).cumsum(0).T
    size, total = np.append(0, size), np.append(0, total)
    means = (total[None, 1:] - total[:-1, None]) / np.maximum(size[None, 1:] - size[:-1, None], 1)
    ends = np.where(np.tri(len(means), k=-1, dtype=bool), np.inf, means)  # a span ends at or after its start
    least = np.minimum.accumulate(ends[:, ::-1], axis=1)[:, ::-1]
    fitted = np.where(np.tri(len(means), k=-1, dtype=bool), -np.inf, least).max(0)
    by_level = dict(zip(levels, fitted))
    assert values == pytest.approx([by_level[a] for a in p])


def at(day: float) -> dt.datetime:
    return dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_customers_leave_the_vintage_when_observation_ends(spark):
    events = [(1, at(0), 1), (2, at(0), 0), (2, at(5.5), 1), (2, at(5.9), 1), (3, at(4), 0), (3, None, 1), (4, at(31), 1)]
    vintages = default_vintages(spark.createDataFrame(events[:6], "customer_id long, event_ts timestamp, default_label long"))
    rows = sorted((str(r.cohort), r.day, r.at_risk, r.defaults, round(r.surviving, 9)) for r in vintages.collect())
    assert rows == [("2026-01-01", 0, 3, 1, round(2 / 3, 9)), ("2026-01-01", 5, 1, 1, 0.0)]
    later = default_vintages(spark.createDataFrame(events, "customer_id long, event_ts timestamp, default_label long"))
    assert {(str(r.cohort), r.day, r.at_risk) for r in later.collect()} == {("2026-01-01", 0, 3), ("2026-01-01", 5, 2), ("2026-02-01", 0, 1)}


def gold_without(tables_dir: str, files: str) -> dict[int, tuple]:
    """Gold by its reference statement over a feed without the files that ``files`` selects."""
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE kept AS SELECT * FROM txn_feed WHERE file_id NOT IN ({files})")
    con.execute("CREATE OR REPLACE VIEW txn_feed AS SELECT * FROM kept")
    return {r[0]: r[1:] for r in con.execute(reference_sql("gold_aggregate")).fetchall()}


def same(old: tuple, new: tuple) -> bool:
    return all(a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9) for a, b in zip(old, new))


@pytest.mark.parametrize("tables, chosen", [(SMALL, True), (ODD, False), (MEDIUM, False)], ids=["sf0.001", "odd", "sf0.01"])
def test_withdrawal_lists_exactly_the_customers_that_change(spark, tables, chosen):
    if chosen:
        position = "row_number() OVER (ORDER BY file_id)"
        faulty = f"SELECT file_id FROM (SELECT file_id, {position} AS n FROM feed_files) WHERE n IN (1, 3)"
    else:
        faulty = f"SELECT file_id FROM ({reference_sql('feed_reconciliation')}) WHERE status = 'mismatch'"
    ids = [r[0] for r in duck(tables).execute(faulty).fetchall()]
    before, after = gold_without(tables, "-1"), gold_without(tables, ", ".join(map(str, ids)) or "-1")
    expected = {}
    for customer in before.keys() | after.keys():
        old, new = before.get(customer), after.get(customer)
        if old is None or new is None or not same(old, new):
            change = "added" if old is None else "removed" if new is None else "changed"
            expected[customer] = (change, *[row and row[i] for i in (0, 1, -1) for row in (old, new)])
    found = {r[0]: tuple(r[1:]) for r in jobs.withdraw_files(spark, tables, ids if chosen else None).collect()}
    assert found.keys() == expected.keys() and bool(found) == bool(ids)
    assert all(same(found[c], expected[c]) for c in found)


def test_withdrawing_nothing_changes_nothing_and_restores_the_layers(spark, tmp_path):
    feed, files = read_feed(spark, SMALL), read_feed_files(spark, SMALL)
    one = files.orderBy("file_id").limit(1).select("file_id")
    assert medallion.withdraw_files(feed, files, one, str(tmp_path)).count() > 0
    assert read_snapshot(spark, str(tmp_path / "bronze")).count() == feed.count()
    assert read_snapshot(spark, str(tmp_path / "silver")).count() < silver_clean(feed, files).count()
    assert medallion.withdraw_files(feed, files, one.where(F.lit(False)), str(tmp_path)).count() == 0
    restored = read_snapshot(spark, str(tmp_path / "gold"))
    assert restored.exceptAll(gold_aggregate(silver_clean(feed, files))).count() == 0


def test_withdrawal_keeps_no_uncompressed_copy_of_silver(spark, tmp_path):
    shared_dir(spark)
    kept = lambda: {p.name for p in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")}
    feed, files, earlier = read_feed(spark, SMALL), read_feed_files(spark, SMALL), kept()
    medallion.withdraw_files(feed, files, files.limit(1).select("file_id"), str(tmp_path)).collect()
    assert kept() == earlier


def test_examples_hold_only_what_was_known(spark):
    two_weeks = dt.timedelta(days=14)
    lines = [  # customer, amount, arrival, default
        (1, 10.0, at(0), 1), (1, 5.0, at(10), 0), (1, 7.0, at(11), None), (1, 1.0, at(24.5), 1),  # the last comes too late
        (2, 3.0, at(10.5), 1),  # nothing known before
        (3, 4.0, at(1), 0), (3, 4.0, at(12), None),  # no outcome after
        (4, 2.0, at(2), 0), (4, 2.0, at(10.2), 0), (4, 2.0, at(24), 1),
        (5, 2.0, None, 0), (5, 2.0, at(12), 1),  # of an unknown file
    ]
    rows = spark.createDataFrame(lines, "customer_id long, amount double, arrived_at timestamp, default_label long")
    gaps = {c: F.lit(None).cast("double") for c in SILVER_COLUMNS if c not in rows.columns}
    rows = rows.withColumns(gaps | {"transaction_id": F.monotonically_increasing_id()})
    found = examples_at(rows, at(10), two_weeks).select("customer_id", "transaction_count", "total_amount", "default_label")
    assert sorted(map(tuple, found.collect())) == [(4, 1, 2.0, 1)]
    found = examples_at(rows, at(9.9), two_weeks).select("customer_id", "transaction_count", "total_amount", "default_label")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 10.0, 0), (4, 1, 2.0, 0)]


def test_backtest_ignores_files_after_the_horizon(spark):
    cutoff, month = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc), dt.timedelta(days=28)
    silver = silver_with_files(read_feed(spark, MEDIUM), read_feed_files(spark, MEDIUM))
    small = {"num_trees": 10, "max_depth": 4}
    whole = backtest_risk_model(spark, silver, [cutoff, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)], month, **small).collect()
    early = backtest_risk_model(spark, silver.where(F.col("arrived_at") <= cutoff + month), [cutoff], month, **small).collect()
    assert whole[:1] == early
    assert whole[0].test_defaults > 0 and whole[0].auc_roc > 0.5
    assert tuple(whole[1])[1:] == (0, 0, 0, 0, None, None, None)
