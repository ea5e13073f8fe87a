"""Jobs that compute operational statistics and validate the index-based score against actual delays."""

from pyspark.sql import DataFrame, SparkSession

from rampwatch.operators import exploration, stations, validation
from rampwatch.plans.features import (
    dedupe_bookings,
    read_flights_with_base_features,
    read_labelled_flights,
)
from rampwatch.plans.scoring import read_scored
from rampwatch.schema import BLENDED, DELAY
from rampwatch.sources.feeds import read_table
from rampwatch.sources.outputs import OutputFolder

STATISTICS_REPORT = "headline_statistics"


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary statistics report and return it with the load factor struct flattened."""
    report = exploration.headline_statistics(read_labelled_flights(spark, data_dir))
    saved_report = OutputFolder.at(spark, output_dir).write_report(
        STATISTICS_REPORT, report
    )
    columns = saved_report.columns
    struct_index = columns.index("load_factor_stats")
    load_exprs = [
        f"load_factor_stats.{name} AS load_factor_{name}"
        for name in saved_report.schema[struct_index].dataType.names
    ]
    return saved_report.selectExpr(
        *columns[:struct_index], *load_exprs, *columns[struct_index + 1 :]
    )


def delay_histogram(
    spark: SparkSession, data_dir: str, bins: int = exploration.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of departure delays with equal-width bins."""
    return exploration.histogram(
        read_flights_with_base_features(spark, data_dir), DELAY, bins
    ).withColumnRenamed("mean", "mean_delay")


def delay_density(
    spark: SparkSession, data_dir: str, points: int = exploration.DENSITY_POINTS
) -> DataFrame:
    """Compute a kernel density estimate of departure delays to overlay on the histogram."""
    density = exploration.density(
        read_flights_with_base_features(spark, data_dir), DELAY, points
    )
    return density.withColumnRenamed("value", "delay_minutes")


def load_delay_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights by class, load factor bin and delay bin, so any data volume can be plotted."""
    return exploration.load_delay_grid(read_scored(spark, data_dir))


def score_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between blended score and departure delay."""
    return validation.compute_correlations(read_scored(spark, data_dir), BLENDED, DELAY)


def class_delay_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test comparing the departure delays of Difficult and Easy flights."""
    return validation.run_class_delay_ttest(read_scored(spark, data_dir))


def top_decile_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean departure delay of the top score decile with that of the remaining flights."""
    return validation.compute_top_decile_delay(read_scored(spark, data_dir))


def station_daypart_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passengers, bags and assistance requests by station, day and daypart for staff planning."""
    return stations.compute_daypart_workload(read_labelled_flights(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of delay, load factor and service request rate per station."""
    return stations.estimate_feature_quantiles(read_labelled_flights(spark, data_dir))


def approx_station_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct booking and bag counts per station without shuffling individual records."""
    return stations.estimate_volumes(
        read_table(spark, data_dir, "pnr_flight_level"),
        read_table(spark, data_dir, "bag_level"),
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate booking lead time quantiles per station. Short lead times make loads hard to plan."""
    return stations.estimate_lead_time_quantiles(dedupe_bookings(spark, data_dir))
