"""How much surge itself changes the chance that a ride is accepted.

Surge occurs at busy hours and on certain distances, which sway acceptance, too,
so comparing surged rides with others mixes both.  Here each ride is compared
with what would be expected of it with and without surge at its own hour and
distance.

Rides are first counted by hour of the week, distance band, surge and
acceptance.  That table has the same size whatever the number of rides, and all
models are fitted on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.bands import quantile_band
from ridelens.operators.lifecycle import ACCEPTED, milestone_pivot
from ridelens.session import checkpointed

HOURS, BANDS, FOLDS = 168, 32, 5
SCHEMA = "rides bigint, surged_rides bigint, raw_effect double, effect double, std_error double"


def requested_rides(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """One row per requested ride whose distance and surge are known and undisputed.

    ``hour`` counts from Monday midnight, by the latest request.
    """
    one_value = lambda c: (F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1)))
    known = (
        rides.groupBy("ride_id")
        .agg(
            (one_value("ride_distance") & one_value("ride_prime_time")).alias("known"),
            F.max("ride_distance").alias("distance"),
            (F.max("ride_prime_time") > 0).cast("int").alias("surged"),
        )
        .where("known")
    )
    times = milestone_pivot(ride_events, ("requested_at", ACCEPTED)).where("requested_at is not null")
    hour = F.weekday("requested_at") * 24 + F.hour("requested_at")
    accepted = F.col(ACCEPTED).isNotNull().cast("int").alias("accepted")
    fold = F.pmod(F.xxhash64("ride_id"), F.lit(FOLDS)).cast("int").alias("fold")
    return known.join(times, "ride_id").select(fold, hour.alias("hour"), "distance", "surged", accepted)


def _settings() -> np.ndarray:
    """The features of every hour and distance band: each on its own, and rough distances by part of the day and by weekday."""
    hour, band = (x.ravel() for x in np.indices((HOURS, BANDS)))
    rough = BANDS // 4
    mixed = ((6 * rough, hour % 24 // 4 * rough + band // 4), (7 * rough, hour // 24 * rough + band // 4))
    return np.hstack([np.ones((HOURS * BANDS, 1)), *(np.eye(n)[x] for n, x in ((HOURS, hour), (BANDS, band), *mixed))])


def _share(features: np.ndarray, hits: np.ndarray, total: np.ndarray, rounds: int = 8, caution: float = 2.0, trust: float = 20.0) -> np.ndarray:
    """The chance of a hit in every setting.

    A logistic regression, held back where little was seen, gives a first guess.  It counts
    as much as ``trust`` rides against those seen in just this setting, so that with
    many rides every setting speaks for itself.
    """
    held = np.r_[1e-3, np.full(features.shape[1] - 1, caution)]
    average = (hits.sum() + 0.5) / (total.sum() + 1)
    slopes = np.r_[np.log(average / (1 - average)), np.zeros(features.shape[1] - 1)]
    chance = lambda: 1 / (1 + np.exp(-np.clip(features @ slopes, -15, 15)))
    for _ in range(rounds):
        guess = chance()
        bend = features.T @ (features * (total * guess * (1 - guess))[:, None]) + np.diag(held)
        slopes += np.linalg.solve(bend, features.T @ (hits - total * guess) - held * np.r_[0, slopes[1:]])
    return (hits + trust * chance()) / (total + trust)


def compare(counts: np.ndarray) -> tuple[float, float]:
    """The average effect and its standard error from counts by fold, setting, surged and accepted.

    Chances of surge and of acceptance are learned from the other folds.  What
    was expected of each ride is then corrected by what happened, weighted by how
    unlikely its surge was, so the result holds if either model does.
    """
    features, values, weights = _settings(), [], []
    for fold in range(FOLDS):
        learned = counts.sum(0) - counts[fold]
        surge = np.clip(_share(features, learned[:, 1].sum(1), learned.sum((1, 2))), 0.01, 0.99)
        without, with_ = (_share(features, learned[:, s, 1], learned[:, s].sum(1)) for s in (0, 1))
        for surged in (0, 1):
            for accepted in (0, 1):
                surprise = (accepted - with_) / surge if surged else (without - accepted) / (1 - surge)
                values.append(with_ - without + surprise)
                weights.append(counts[fold, :, surged, accepted])
    values, weights = np.concatenate(values), np.concatenate(weights)
    effect = np.average(values, weights=weights)
    return float(effect), float(np.sqrt(np.average((values - effect) ** 2, weights=weights) / weights.sum()))


def surge_effect(rides: DataFrame, ride_events: DataFrame) -> DataFrame:
    """One row: how many rides were compared, the plain difference in acceptance, and the effect of surge itself.

    The three results are null unless there are rides both with and without surge.
    """
    facts = checkpointed(requested_rides(rides, ride_events))
    banded = quantile_band(facts, "distance", BANDS)
    table = banded.groupBy("fold", "hour", "band", "surged", "accepted").count().toPandas()
    counts = np.zeros((FOLDS, HOURS, BANDS, 2, 2))
    np.add.at(counts, tuple(table[c] for c in ("fold", "hour", "band", "surged", "accepted")), table["count"])
    totals = counts.sum((0, 1, 2))
    results = (None, None, None)
    if totals.sum(1).all():
        shares = totals[:, 1] / totals.sum(1)
        results = (float(shares[1] - shares[0]), *compare(counts.reshape(FOLDS, HOURS * BANDS, 2, 2)))
    return rides.sparkSession.createDataFrame([(int(totals.sum()), int(totals[1].sum()), *results)], SCHEMA)
