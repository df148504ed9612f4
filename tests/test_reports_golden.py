"""The six reports on the hand-made tables, against rows derived by hand."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows, canon_rows, spark_rows
from fixture_tables import fixture_frames
from ridelens.plans import reports


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def test_weekly_activity(spark):
    out = reports.weekly_activity(*fixture_frames(spark))
    expected = [
        (d("2023-12-25"), "unknown_onboard_date", 1, 1, 13.0961, 1),
        (d("2024-01-01"), "onboard_date_available", 2, 4, 432.74025, 4),
        (d("2024-01-08"), "onboard_date_available", 1, 1, 5.0, 1),
        # d1's undated ride, plus one empty driver-day key shared by d3 and d5.
        (None, "onboard_date_available", 1, 1, 26.1922, 2),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_tenure(spark):
    out = reports.driver_tenure(*fixture_frames(spark))
    expected = [
        ("d1", d("2024-01-01"), d("2024-01-08"), 7, 3, 3, 31.1922),
        ("d2", d("2024-01-03"), d("2024-01-07"), 4, 2, 2, 400.0),
        ("d3", d("2024-01-02"), None, 0, 0, 0, None),
        ("d5", d("2024-01-13"), None, 0, 0, 0, None),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_retention_curve(spark):
    out = reports.retention_curve(*fixture_frames(spark))
    expected = [
        (None, 0, 0), (0, 4, 2), (1, 2, 1), (2, 1, 0), (4, 1, 1), (5, 2, 0),
        (6, 2, 0), (7, 1, 1), (10, 1, 0), (11, 1, 0), (12, 1, 0),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_cohort_profile(spark):
    out = reports.driver_cohort_profile(*fixture_frames(spark))
    low = "less or equal to 7 active days"
    expected = [
        ("d1", low, 3, 4, 18.70414, 31.0, 63.93245, 150),
        ("d2", low, 2, 2, 372.84, 301.5, 400.0, 0),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_daily_trend(spark):
    out = reports.driver_daily_trend(*fixture_frames(spark))
    low = "less or equal to 7 active days"
    expected = [
        ("d1", d("2024-01-01"), 1, low, 1, 6.214, 10.0, 13.0961),
        ("d1", d("2024-01-02"), 2, low, 1, 6.214, 10.0, 19.64415),
        ("d1", d("2024-01-08"), 3, low, 1, 0.06214, 1.0, 5.0),
        ("d1", None, 4, low, 1, 6.214, 10.0, 26.1922),
        ("d2", d("2024-01-03"), 1, low, 1, None, 1.5, None),
        ("d2", d("2024-01-07"), 2, low, 1, 372.84, 300.0, 400.0),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_eligibility(spark):
    out = reports.driver_eligibility(*fixture_frames(spark))
    expected = [
        ("d1", 12, 10, 3, 63.93245),
        ("d2", 10, 0, 2, 400.0),
        ("d3", 11, 10, 0, None),
        ("d5", 0, None, 0, None),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_daily_trend_sums_to_cohort_profile(spark):
    frames = fixture_frames(spark)
    trend = reports.driver_daily_trend(*frames).groupBy("driver_id").sum("distinct_rides", "ride_costs")
    profile = reports.driver_cohort_profile(*frames).select("driver_id", "distinct_rides", "ride_costs")
    assert_same_rows(spark_rows(trend), spark_rows(profile))


def test_results_do_not_depend_on_partitioning(spark):
    one = fixture_frames(spark, partitions=1)
    many = fixture_frames(spark, partitions=8)
    for build in (reports.weekly_activity, reports.driver_cohort_profile, reports.retention_curve):
        assert spark_rows(build(*one)) == spark_rows(build(*many))


def test_driver_rating_profile_on_made_up_rows(spark):
    from fixture_tables import ts
    from ridelens.plans import drivers

    # Made-up rows: x1 is exported twice under a and once under b, x3 is rated
    # without a drop-off, x4 has no driver, x5 is rated before its drop-off and
    # x6 is known only to the log.
    rides = [
        ("a", "x1", 1000, 60, 0),
        ("a", "x1", 1000, 60, 0),
        ("b", "x1", 1000, 60, 0),
        ("a", "x2", 1000, 60, 0),
        ("a", "x3", 1000, 60, 0),
        (None, "x4", 1000, 60, 0),
        ("c", "x5", 1000, 60, 0),
    ]
    events = [
        ("x1", "dropped_off_at", ts("2024-01-01 10:00:00")),
        ("x1", "dropped_off_at", ts("2024-01-01 10:05:00")),
        ("x1", "driver_rated_at", ts("2024-01-01 10:06:30")),
        ("x2", "dropped_off_at", ts("2024-01-01 11:00:00")),
        ("x2", "driver_rated_at", None),
        ("x3", "driver_rated_at", ts("2024-01-01 12:00:00")),
        ("x4", "dropped_off_at", ts("2024-01-01 12:00:00")),
        ("x4", "driver_rated_at", ts("2024-01-01 12:01:00")),
        ("x5", "dropped_off_at", ts("2024-01-01 13:00:00")),
        ("x5", "driver_rated_at", ts("2024-01-01 12:59:00.500000")),
        ("x6", "dropped_off_at", ts("2024-01-01 14:00:00")),
    ]
    _, r, e = fixture_frames(spark, rides=rides, events=events)
    out = drivers.driver_rating_profile(r, e)
    expected = [
        ("a", 2, 1, 0.5, 90.0, 90.0, 0),
        ("b", 1, 1, 1.0, 90.0, 90.0, 0),
        ("c", 1, 1, 1.0, -59.5, -59.5, 1),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_reactivation_window_edges(spark):
    from fixture_tables import ts
    from ridelens.plans import drivers

    # Made-up rows: one ride per active date of driver a, two on 2024-02-01.
    # 01-01 -> 01-16 is a 14-day break (not a return); 01-16 -> 02-01 is 15
    # days (a return); 02-28 is the 28th day from 02-01 (inside its window),
    # 02-29 the 29th (outside); 02-01 -> 02-28 is another return.
    dates = ["2024-01-01", "2024-01-16", "2024-02-01", "2024-02-01", "2024-02-28", "2024-02-29"]
    rides = [("a", f"y{i}", 1000, 60, 0) for i in range(len(dates))] + [(None, "y9", 1000, 60, 0)]
    events = [(f"y{i}", "accepted_at", ts(f"{d} 09:00:00")) for i, d in enumerate(dates)]
    events.append(("y9", "accepted_at", ts("2024-03-30 09:00:00")))
    _, r, e = fixture_frames(spark, rides=rides, events=events)
    out = drivers.driver_reactivation(r, e)
    expected = [
        ("a", d("2024-01-16"), d("2024-02-01"), 15, 2, 3),
        ("a", d("2024-02-01"), d("2024-02-28"), 26, 2, 2),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_driver_value_curve(spark):
    from ridelens.plans import cohorts

    out = cohorts.driver_value_curve(*fixture_frames(spark))
    # Calendar: 2023-12-31, 01-01, 01-02, 01-03, 01-07, 01-08, 01-13.  Offset 0 is
    # observable by d1, d3, d2 and d5; d1 earns r1 on day 0, r2 on day 1 and r3
    # (raised to the 5.0 minimum) on day 7; d2 drives r6 (no fare) on day 0 and
    # r5 (capped at 400) on day 4; r4 has no acceptance and d4 is not rostered.
    expected = [
        (0, 4, 2, 13.0961, 3.274025, 3.274025),
        (1, 2, 1, 19.64415, 9.822075, 13.0961),
        (2, 1, 0, 0.0, 0.0, 13.0961),
        (4, 1, 1, 400.0, 400.0, 413.0961),
        (5, 2, 0, 0.0, 0.0, 413.0961),
        (6, 2, 0, 0.0, 0.0, 413.0961),
        (7, 1, 1, 5.0, 5.0, 418.0961),
        (10, 1, 0, 0.0, 0.0, 418.0961),
        (11, 1, 0, 0.0, 0.0, 418.0961),
        (12, 1, 0, 0.0, 0.0, 418.0961),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))


def test_weekly_fare_adjustments_on_made_up_rows(spark):
    from fixture_tables import ts
    from ridelens.plans import revenue

    # Made-up rows: f1 is exported twice and adjusted twice (a repeated row)
    # after its drop-off, f2 is adjusted before its drop-off, f3 is adjusted but
    # never accepted, f4's adjustment has no time and x9 is known only to the log.
    rides = [
        ("a", "f1", 10000, 600, 0),
        ("a", "f1", 10000, 600, 0),
        ("b", "f2", 10000, 600, 50),
        ("c", "f3", 10000, 600, 0),
        ("d", "f4", 10000, 600, 0),
    ]
    events = [
        ("f1", "accepted_at", ts("2024-01-01 08:00:00")),
        ("f1", "dropped_off_at", ts("2024-01-01 08:20:00")),
        ("f1", "fare_adjusted_at", ts("2024-01-01 09:00:00")),
        ("f1", "fare_adjusted_at", ts("2024-01-01 09:00:00")),
        ("f2", "accepted_at", ts("2024-01-02 10:00:00")),
        ("f2", "fare_adjusted_at", ts("2024-01-02 10:10:00")),
        ("f2", "dropped_off_at", ts("2024-01-02 10:30:00")),
        ("f3", "fare_adjusted_at", ts("2024-01-03 12:00:00")),
        ("f4", "accepted_at", ts("2024-01-08 09:00:00")),
        ("f4", "fare_adjusted_at", None),
        ("x9", "fare_adjusted_at", ts("2024-01-08 10:00:00")),
    ]
    _, r, e = fixture_frames(spark, rides=rides, events=events)
    out = revenue.weekly_fare_adjustments(r, e)
    expected = [
        (d("2024-01-01"), 2, 32.74025, 2, 1.0, 32.74025, 3, 1),
        (d("2024-01-08"), 1, 13.0961, 0, 0.0, 0.0, 0, 0),
        (None, 1, 13.0961, 1, 1.0, 13.0961, 1, 0),
    ]
    assert_same_rows(spark_rows(out), canon_rows(expected))
