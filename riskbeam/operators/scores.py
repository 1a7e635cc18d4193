"""Published score log: effective scores and the reports built on them.

A customer can be published twice for one model version (a retry with a
later time and a revised score), and rows can repeat exactly. The effective
score of a (customer, version) is its latest row by ``scored_at``, ties to
the larger risk score, then the larger default probability. Every report
here starts from the effective scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = [
    "customer_id",
    "model_version",
    "risk_score",
    "default_probability",
    "segment_id",
    "scored_at",
    "observed_default",
]

# Published versions compared by default: the previous and current monthly models.
DEFAULT_FROM_VERSION = "rf-2026.02.0"
DEFAULT_TO_VERSION = "rf-2026.03.0"
CANDIDATE_SUFFIX = "-rc"
# Risk-score bands: ten bands of ten points, lower scores in band 0 and
# scores of 100 or more in band 9.
BAND_WIDTH = 10.0
BANDS = 10
PSI_FLOOR = 0.0001


def effective_scores(score_log: DataFrame) -> DataFrame:
    """One row per (customer_id, model_version): its effective publication.

    Groups hold one or two rows, so the window's sort per group is trivial;
    ``row_number() == 1`` is also limited before the shuffle.
    """
    latest = Window.partitionBy("customer_id", "model_version").orderBy(
        F.col("scored_at").desc(),
        F.col("risk_score").desc(),
        F.col("default_probability").desc_nulls_last(),
    )
    return (
        score_log.withColumn("_pick", F.row_number().over(latest))
        .where(F.col("_pick") == 1)
        .select(*SCORE_COLUMNS)
    )


def latest_per_customer(scores: DataFrame) -> DataFrame:
    """Each customer's score with the latest scored_at, ties to the later version."""
    latest = Window.partitionBy("customer_id").orderBy(F.col("scored_at").desc(), F.col("model_version").desc())
    return scores.withColumn("_pick", F.row_number().over(latest)).where(F.col("_pick") == 1).drop("_pick")


def score_asof(effective: DataFrame, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """Each customer's published score as it stood at ``as_of`` (UTC)."""
    visible = effective.where(F.col("scored_at") <= F.lit(as_of).cast("timestamp"))
    return latest_per_customer(visible).select(*SCORE_COLUMNS[:-1])


def score_trend(effective: DataFrame) -> DataFrame:
    """Each customer's scores in publication order with the change since the last."""
    order = Window.partitionBy("customer_id").orderBy("scored_at", "model_version")
    previous_score = F.lag("risk_score").over(order)
    return effective.select(
        "customer_id",
        "model_version",
        "scored_at",
        "risk_score",
        F.lag("model_version").over(order).alias("previous_version"),
        previous_score.alias("previous_score"),
        (F.col("risk_score") - previous_score).alias("delta"),
        F.row_number().over(order).alias("position"),
    )


def latest_version(score_log: DataFrame) -> DataFrame:
    """One-row frame holding the model_version with the latest scored_at."""
    return score_log.agg(F.max_by("model_version", "scored_at").alias("model_version"))


def segment_members(
    effective: DataFrame, model_version: str | DataFrame, segments: Sequence[int] = (0,)
) -> DataFrame:
    """Customers of one published version whose segment is in ``segments``.

    ``model_version`` is a version label or a one-row frame holding one (see
    :func:`latest_version`), which keeps the whole query lazy.
    """
    chosen = _restrict_version(effective, model_version)
    return chosen.where(F.col("segment_id").isin(list(segments))).select(
        "customer_id", "segment_id", "risk_score", "scored_at"
    )


def _restrict_version(effective: DataFrame, model_version: str | DataFrame) -> DataFrame:
    if isinstance(model_version, DataFrame):
        return effective.join(model_version.select("model_version"), on="model_version", how="left_semi")
    return effective.where(F.col("model_version") == model_version)


def _version_pair(effective: DataFrame, from_version: str, to_version: str, how: str) -> DataFrame:
    old = effective.where(F.col("model_version") == from_version).select(
        "customer_id", F.col("risk_score").alias("old_risk_score"), F.col("segment_id").alias("old_segment_id")
    )
    new = effective.where(F.col("model_version") == to_version).select(
        "customer_id", F.col("risk_score").alias("new_risk_score"), F.col("segment_id").alias("new_segment_id")
    )
    return old.join(new, on="customer_id", how=how)


def segment_transitions(
    effective: DataFrame, from_version: str = DEFAULT_FROM_VERSION, to_version: str = DEFAULT_TO_VERSION
) -> DataFrame:
    """Customers moving between segments from one version to the next."""
    both = _version_pair(effective, from_version, to_version, "inner")
    moves = both.groupBy(
        F.col("old_segment_id").alias("from_segment"), F.col("new_segment_id").alias("to_segment")
    ).agg(F.count(F.lit(1)).alias("customers"))
    # One row per segment pair, at most (segments + 1)^2 rows: the total is a
    # window over that small table.
    total = F.sum("customers").over(Window.partitionBy())
    return moves.withColumn("share", F.col("customers") / total)


def serving_change_set(
    effective: DataFrame, from_version: str = DEFAULT_FROM_VERSION, to_version: str = DEFAULT_TO_VERSION
) -> DataFrame:
    """Inserts, updates and deletes between two published versions."""
    in_old = F.col("_old").isNotNull()
    in_new = F.col("_new").isNotNull()
    old = effective.where(F.col("model_version") == from_version).select(
        "customer_id",
        F.col("risk_score").alias("old_risk_score"),
        F.col("segment_id").alias("old_segment_id"),
        F.lit(True).alias("_old"),
    )
    new = effective.where(F.col("model_version") == to_version).select(
        "customer_id",
        F.col("risk_score").alias("new_risk_score"),
        F.col("segment_id").alias("new_segment_id"),
        F.lit(True).alias("_new"),
    )
    pair = old.join(new, on="customer_id", how="full_outer")
    same = F.col("old_risk_score").eqNullSafe(F.col("new_risk_score")) & F.col("old_segment_id").eqNullSafe(
        F.col("new_segment_id")
    )
    change = (
        F.when(~in_old, F.lit("insert")).when(~in_new, F.lit("delete")).when(~same, F.lit("update"))
    )
    return pair.select(
        "customer_id",
        change.alias("change"),
        "old_risk_score",
        "new_risk_score",
        "old_segment_id",
        "new_segment_id",
    ).where(F.col("change").isNotNull())


def serving_upsert(effective: DataFrame, versions: Sequence[str] | None = None) -> DataFrame:
    """Current serving rows after applying published versions in time order.

    Applying versions one after another, where a later publication replaces
    a customer's row and nothing is deleted, leaves each customer's row with
    the latest scored_at (ties to the later version). That result is
    computed directly, so re-applying the same versions changes nothing.
    By default every version except release candidates is applied.
    """
    if versions is None:
        applied = effective.where(~F.col("model_version").endswith(CANDIDATE_SUFFIX))
    else:
        applied = effective.where(F.col("model_version").isin(list(versions)))
    return latest_per_customer(applied).select(*SCORE_COLUMNS[:-1])


def merge_serving(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new effective rows into an existing serving table by customer_id."""
    return latest_per_customer(current.unionByName(updates)).select(*SCORE_COLUMNS[:-1])


def risk_band(score) -> F.Column:
    """Band 0..9 of a 0-100 risk score; out-of-range scores go to the end bands."""
    band = F.floor(score / F.lit(BAND_WIDTH)).cast("int")
    return F.when(band < 0, F.lit(0)).when(band > BANDS - 1, F.lit(BANDS - 1)).otherwise(band)


def risk_score_histogram(effective: DataFrame) -> DataFrame:
    """Customers per (version, risk band), with mean probability and default rate."""
    return effective.groupBy("model_version", risk_band(F.col("risk_score")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("default_probability").alias("mean_probability"),
        F.count("observed_default").alias("observed"),
        F.avg("observed_default").alias("default_rate"),
    )


def score_drift_psi(
    effective: DataFrame, from_version: str = DEFAULT_FROM_VERSION, to_version: str = DEFAULT_TO_VERSION
) -> DataFrame:
    """Population stability index of risk scores between two versions, per band.

    Band shares come from one aggregation over both versions. The ten bands
    are generated with ``sequence`` so that empty bands still appear.
    """
    pair = effective.where(F.col("model_version").isin(from_version, to_version))
    counts = pair.groupBy().agg(
        *[
            F.count_if((F.col("model_version") == version) & (risk_band(F.col("risk_score")) == b)).alias(
                f"_{side}_{b}"
            )
            for side, version in (("from", from_version), ("to", to_version))
            for b in range(BANDS)
        ],
        F.count_if(F.col("model_version") == from_version).alias("_from_n"),
        F.count_if(F.col("model_version") == to_version).alias("_to_n"),
    )
    bins = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(b).alias("bin"),
                    F.try_divide(F.col(f"_from_{b}").cast("double"), F.col("_from_n")).alias("from_share"),
                    F.try_divide(F.col(f"_to_{b}").cast("double"), F.col("_to_n")).alias("to_share"),
                )
                for b in range(BANDS)
            ]
        )
    )
    shares = counts.select(bins.alias("_b")).select("_b.bin", "_b.from_share", "_b.to_share")
    floor_from = F.when(F.col("from_share") == 0, F.lit(PSI_FLOOR)).otherwise(F.col("from_share"))
    floor_to = F.when(F.col("to_share") == 0, F.lit(PSI_FLOOR)).otherwise(F.col("to_share"))
    return shares.withColumn("contribution", (floor_to - floor_from) * F.log(floor_to / floor_from))


def released(scores: DataFrame) -> DataFrame:
    """Scores of released versions; candidates are left out."""
    return scores.where(~F.col("model_version").endswith(CANDIDATE_SUFFIX))


def score_backfill_gaps(gold: DataFrame, score_log: DataFrame) -> DataFrame:
    """Gold customers whom the latest released version didn't score, with their last released score if any."""
    log = released(score_log)
    publication = F.struct("scored_at", "model_version")  # ties go to the later version
    latest = log.agg(F.max(publication)["model_version"].alias("model_version"))
    scored = log.join(F.broadcast(latest), "model_version", "left_semi").select("customer_id")
    last = log.groupBy("customer_id").agg(F.max(publication).alias("_last"))
    return gold.join(scored, "customer_id", "left_anti").join(last, "customer_id", "left").select(
        "customer_id",
        "transaction_count",
        "risk_score",
        F.col("_last.model_version").alias("last_version"),
        F.col("_last.scored_at").alias("last_scored_at"),
    )


def segment_stability(effective: DataFrame) -> DataFrame:
    """How many of each customer's released scores kept the segment of the score before; unknown ones are passed over."""
    earlier = Window.partitionBy("customer_id").orderBy("scored_at", "model_version").rowsBetween(Window.unboundedPreceding, -1)
    rows = released(effective).withColumn("_previous", F.last("segment_id", ignorenulls=True).over(earlier))
    newest = F.max(F.when(F.col("segment_id").isNotNull(), F.struct("scored_at", "model_version", "segment_id")))
    return rows.groupBy("customer_id").agg(
        F.count("segment_id").alias("versions"),
        F.count_if(F.col("segment_id") == F.col("_previous")).alias("kept"),
        F.count_distinct("segment_id").alias("segments"),
        newest["segment_id"].alias("current_segment"),
    )
