"""Test statistics on degenerate inputs and compare approximations with exact values."""

import numpy as np
import pytest

from rampwatch.operators import stations, validation
from rampwatch.plans import features_sql, scoring_sql, statistics
from rampwatch.schema import BLENDED, CLASS, DELAY, ORIGIN
from tests import brute_force
from tests.support import collect_single_row, run_duckdb_query
from tests.tables import create_df


def make_delays_df(spark, *values):
    return create_df(spark, f"{DELAY} double", [(value,) for value in values])


def run_class_delay_test(spark, difficult_delays, easy_delays):
    rows = [("Difficult", delay) for delay in difficult_delays] + [
        ("Easy", delay) for delay in easy_delays
    ]
    return collect_single_row(
        validation.run_class_delay_ttest(
            create_df(spark, f"{CLASS} string, {DELAY} double", rows)
        )
    )


def assert_within_rank_error(estimate, values, quantile):
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def test_class_delay_ttest_matches_welch_ttest(spark, odd_dir):
    sql = f"SELECT list({DELAY}) FROM scored WHERE {DELAY} IS NOT NULL GROUP BY {CLASS} ORDER BY {CLASS}"
    (difficult_delays,), (easy_delays,), _ = run_duckdb_query(
        f"WITH {scoring_sql.SCORE_CTES} {sql}", odd_dir
    )[1]
    difficult_sq_se, easy_sq_se = (
        np.var(group, ddof=1) / len(group) for group in (difficult_delays, easy_delays)
    )
    t_stat = (np.mean(difficult_delays) - np.mean(easy_delays)) / np.sqrt(
        difficult_sq_se + easy_sq_se
    )
    dof = (difficult_sq_se + easy_sq_se) ** 2 / (
        difficult_sq_se**2 / (len(difficult_delays) - 1)
        + easy_sq_se**2 / (len(easy_delays) - 1)
    )
    expected = [
        len(difficult_delays),
        len(easy_delays),
        np.mean(difficult_delays),
        np.mean(easy_delays),
        t_stat,
        dof,
    ]
    expected.append(brute_force.student_t_two_sided(t_stat, dof))
    assert list(
        collect_single_row(statistics.class_delay_ttest(spark, odd_dir)).values()
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("difficult", "easy"),
    [([], [1.0, 2.0]), ([5.0], [1.0, 2.0]), ([0.1] * 7, [0.7] * 9)],
)
def test_class_delay_ttest_is_null_for_too_few_samples_or_zero_variance(
    spark, difficult, easy
):
    result = run_class_delay_test(spark, difficult, easy)
    assert [
        result[name] for name in ("t_statistic", "degrees_of_freedom", "p_value")
    ] == [None] * 3


def test_p_values_at_both_extremes(spark):
    assert run_class_delay_test(spark, [1.0, 3.0], [0.0, 4.0])["p_value"] == 1
    assert (
        run_class_delay_test(spark, [1e6, 1e6 + 1] * 50, [0.0, 1.0] * 50)["p_value"]
        == 0
    )


def test_spearman_exceeds_pearson_for_nonlinear_monotonic_data(spark, many_slices):
    df = create_df(
        spark,
        "x double, y double",
        [(float(n), 10.0**n) for n in range(9)] + [(None, 1.0)],
    )
    result = collect_single_row(validation.compute_correlations(df, "x", "y"))
    assert (
        result["flights"] == 9
        and result["spearman"] == pytest.approx(1)
        and result["pearson"] < 0.7
    )


def test_top_decile_includes_all_ties(spark):
    df = create_df(
        spark,
        f"{BLENDED} double, {DELAY} double",
        [(0.1, 0.0)] * 6 + [(0.7, 30.0)] * 3 + [(0.7, None)],
    )
    assert list(
        collect_single_row(validation.compute_top_decile_delay(df)).values()
    ) == [0.7, 4, 6, 30.0, 0.0]


def test_feature_quantiles_are_within_rank_error(spark, odd_dir):
    list_exprs = ", ".join(
        f"list({name}) FILTER ({name} IS NOT NULL)"
        for name in stations.PROFILED_FEATURES
    )
    _, rows = run_duckdb_query(
        f"WITH {features_sql.FEATURE_CTES} SELECT {ORIGIN}, {list_exprs} FROM features GROUP BY 1",
        odd_dir,
    )
    exact = {
        (row[0], name): values
        for row in rows
        for name, values in zip(stations.PROFILED_FEATURES, row[1:])
        if values
    }
    estimates = statistics.approx_feature_quantiles(spark, odd_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row[ORIGIN], row.feature]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in (25, 50, 75, 90):
            assert_within_rank_error(row[f"p{percentile}"], values, percentile / 100)


def test_lead_time_quantiles_are_within_rank_error(spark, odd_dir):
    sql = f"SELECT {ORIGIN}, list(booking_lead_time_days) FROM bookings WHERE booking_lead_time_days IS NOT NULL"
    exact = dict(
        run_duckdb_query(f"WITH {features_sql.BOOKING_CTES} {sql} GROUP BY 1", odd_dir)[
            1
        ]
    )
    estimates = statistics.approx_lead_time_quantiles(spark, odd_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        lead_times = exact[row[ORIGIN]]
        assert (row.bookings, row.short_lead_bookings) == (
            len(lead_times),
            sum(lead_time < 3 for lead_time in lead_times),
        )
        for percentile in (10, 50, 90):
            assert row[f"p{percentile}"] in lead_times
            assert_within_rank_error(
                row[f"p{percentile}"], lead_times, percentile / 100
            )


def test_station_volume_estimates_are_within_five_percent(spark, odd_dir):
    union_sql = "SELECT *, 1 AS booked FROM pnr_flight_level UNION ALL BY NAME SELECT *, 1 AS scanned FROM bag_level"
    count_exprs = "count(booked), count(scanned), count(DISTINCT record_locator), count(DISTINCT bag_tag_unique_number)"
    exact = {
        row[0]: row[1:]
        for row in run_duckdb_query(
            f"SELECT {ORIGIN}, {count_exprs} FROM ({union_sql}) GROUP BY 1", odd_dir
        )[1]
    }
    estimates = {
        row[0]: row[1:]
        for row in statistics.approx_station_volumes(spark, odd_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for station, exact_counts in exact.items():
        assert estimates[station][:2] == exact_counts[:2]
        assert estimates[station][2:] == pytest.approx(
            exact_counts[2:], rel=0.05, abs=3
        )


def test_volume_estimate_is_accurate_for_high_cardinality_hub(spark):
    bookings_df = spark.range(600_000).selectExpr(
        f"'HUB' AS {ORIGIN}", "string(id % 300000) AS record_locator"
    )
    bags_df = spark.range(5).selectExpr(
        f"'HUB' AS {ORIGIN}", "string(NULL) AS bag_tag_unique_number"
    )
    row = collect_single_row(stations.estimate_volumes(bookings_df, bags_df))
    assert (row["bookings"], row["bag_rows"], row["bags"]) == (
        pytest.approx(300_000, rel=0.05),
        5,
        0,
    )
