"""Tests for the end-to-end analysis of CSV feeds and the other CLI commands."""

import inspect
from pathlib import Path

import pytest

from rampwatch import cli
from rampwatch.model.classifier import BoostingSettings
from rampwatch.operators.rules import DifficultyRules
from rampwatch.plans.analysis import run_analysis
from rampwatch.schema import DAY, FEED_SCHEMAS
from rampwatch.sources.feeds import read_table
from rampwatch.sources.outputs import OutputFolder
from tests.support import assert_same_rows, get_shared_tables_dir
from tests.tables import make_flight, table

EXPECTED_OUTPUTS = {
    "booking_features.parquet",
    "charts",
    "cost_benefit.json",
    "destination_difficulty.csv",
    "driver_deltas.csv",
    "feature_importances.csv",
    "flight_scores.csv",
    "headline_statistics.json",
    "master_features.parquet",
    "model",
    "model_metrics.json",
    "recommended_actions.json",
    "scored_flights.parquet",
    "sql",
    "statistical_validation.json",
    "tables",
}


def export_as_csv(
    spark, data_dir: str, output_dir: Path, transform_flights=lambda df: df
) -> str:
    for feed in FEED_SCHEMAS:
        feed_df = read_table(spark, data_dir, feed)
        OutputFolder(spark, str(output_dir)).write_csv(
            feed, transform_flights(feed_df) if feed == "flight_level" else feed_df
        )
    return str(output_dir)


def test_too_few_training_days_fail_before_writing_output(spark, tmp_path):
    csv_dir = export_as_csv(
        spark,
        get_shared_tables_dir("sf0.001"),
        tmp_path,
        lambda df: df.filter(f"{DAY} < '2024-02-22'"),
    )
    with pytest.raises(ValueError, match="at least two training days"):
        run_analysis(spark, csv_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_ingestion_preserves_newlines_and_empty_strings_and_rejects_truncated_records(
    spark, tmp_path
):
    flights_df = table(
        spark,
        "flight_level",
        [make_flight(fleet_type='B737\n"leased"'), make_flight(number=2, carrier="")],
    )
    csv_dir = export_as_csv(
        spark,
        get_shared_tables_dir("sf0.001"),
        tmp_path / "feeds",
        lambda _: flights_df,
    )
    cli.main(["load", "flight_level", csv_dir, str(tmp_path / "data")])
    assert_same_rows(
        read_table(spark, str(tmp_path / "data"), "flight_level"), flights_df
    )

    # Write a deliberately truncated record.
    Path(csv_dir, "flight_level.csv", "late.csv").write_text(
        ",".join(flights_df.columns) + "\nTT,3,2024-03-0"
    )
    with pytest.raises(
        Exception, match="late.csv has a record with the wrong number of fields"
    ):
        cli.main(["analyse", csv_dir, str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_imports_raw_files_and_runs_job(spark, tmp_path, capsys):
    (tmp_path / "landing" / "airports").mkdir(parents=True)
    (tmp_path / "landing" / "airports" / "1.csv").write_text(
        "airport_iata_code,iso_country_code\nAAA,US\nBBB\n"
    )
    cli.main(["import-lines", str(tmp_path / "landing"), str(tmp_path / "data")])
    cli.main(
        ["run", "rejected_extract_lines", str(tmp_path / "data"), str(tmp_path / "out")]
    )
    assert "too_few_fields" in capsys.readouterr().out
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet"))
    assert_same_rows(
        quarantine_df, [("airports/1.csv", 3, "airports", "too_few_fields", "BBB")]
    )


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.find_jobs().keys()
        and "hardest" in descriptions["hardest_flights_per_day"]
    )


def test_jobs_require_only_session_and_data_dir():
    for job in cli.find_jobs().values():
        inspect.signature(job).bind("session", "folder")


def test_training_jobs_default_to_full_ensemble():
    job_parameters = [
        inspect.signature(job).parameters
        for job in (*cli.find_jobs().values(), run_analysis)
    ]
    assert [
        params["settings"].default.trees
        for params in job_parameters
        if "settings" in params
    ] == [600] * 25


@pytest.mark.parametrize("job", ["feature_importance", "dependence_sample"])
def test_rejects_trees_too_deep_to_explain_before_reading_feeds(spark, tmp_path, job):
    missing_dir = str(tmp_path / "absent")
    deep_settings = BoostingSettings(depth=11)
    with pytest.raises(ValueError, match="cannot be explained"):
        cli.find_jobs()[job](spark, missing_dir, settings=deep_settings)
    with pytest.raises(ValueError, match="cannot be explained"):
        run_analysis(spark, missing_dir, missing_dir, deep_settings)
