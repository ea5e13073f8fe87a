"""Tests for the trained model: holdout accuracy, determinism, data leakage, reporting and persistence."""

from dataclasses import replace

import numpy as np
import pytest

from rampwatch.model import alternatives
from rampwatch.model.classifier import BoostingSettings, Classifier
from rampwatch.model.matrix import POST_DEPARTURE_FEATURES, MODEL_FEATURES, TrainingSet
from rampwatch.model.training import DifficultyModel, model_report, train_model
from rampwatch.operators.features import build_model_features
from rampwatch.operators.frames import with_columns
from rampwatch.operators.scenarios import compute_score_shifts
from rampwatch.plans import modelling
from rampwatch.schema import (
    ACTUAL_ARRIVAL,
    ACTUAL_DEPARTURE,
    BLENDED,
    DAY,
    FEED_SCHEMAS,
    FLIGHT_KEY,
    GROUND_TIME,
    LABEL,
    PREDICTION,
    PROBABILITY,
    RAW_PROBABILITY,
    SPLIT,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_single_row,
    collect_rows,
    get_shared_tables_dir,
)
from tests.tables import day, feeds, make_flight, read_rows, write_tables

TINY_SETTINGS = BoostingSettings(trees=2, depth=3, min_leaf_rows=5)


@pytest.fixture(scope="module")
def model(analysis) -> DifficultyModel:
    return analysis.training.model


def test_raw_probability_matches_mllib(analysis, model):
    gbt_model = model.scorer.classifier.trees
    rows = (
        gbt_model.transform(TrainingSet.of(analysis.features).rows)
        .select("probability")
        .collect()
    )
    assert_same_rows(
        analysis.scored.select(RAW_PROBABILITY),
        [(float(row.probability[1]),) for row in rows],
    )


def test_input_order_does_not_change_model(analysis, model):
    shuffled_df = analysis.features.where(model.scorer.split.is_training).repartition(7)
    refitted_classifier = Classifier.fit(TrainingSet.of(shuffled_df), analysis.settings)
    assert_same_rows(
        refitted_classifier.predict(analysis.features).select("margin"),
        analysis.scored.select("margin"),
    )


def test_shuffle_partition_count_does_not_change_model(spark, configure):
    noise_exprs = (
        f"xxhash64(id, {seed}) / {2.0**63} AS {name}" for seed, name in enumerate("xyz")
    )
    df = spark.range(120_000).selectExpr(f"DATE'2024-03-01' AS {DAY}", *noise_exprs)
    labelled_df = with_columns(df, **{LABEL: "int(x * y + z / 9 > 0.2)"})
    margins = []
    for num_partitions in ("2", "9"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        classifier = Classifier.fit(
            TINY_SETTINGS.lay_out(labelled_df, ["x", "y"]), TINY_SETTINGS
        )
        margins.append(
            collect_rows(classifier.predict(df.where("z > 0.9")).select("x", "margin"))
        )
    assert_same_rows(*margins)


def test_training_set_keeps_duplicates_and_spreads_them_across_partitions(spark):
    duplicates_df = spark.range(80_001).selectExpr(
        f"DATE'2024-03-01' AS {DAY}", f"1 AS {LABEL}", "double(NULL) AS x"
    )
    train_df = TrainingSet.of(duplicates_df, ["x"]).rows
    partition_sizes = [
        size
        for _, size in train_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 80_001 and max(partition_sizes) < 40_000


def test_save_load_round_trip_preserves_scores(spark, analysis, model, tmp_path):
    replace(model, threshold=0.99).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    columns = [*FLIGHT_KEY, SPLIT, PROBABILITY, BLENDED, PREDICTION]
    rescored_df = DifficultyModel.load(spark, str(tmp_path)).score(analysis.features)
    assert_same_rows(rescored_df.select(*columns), analysis.scored.select(*columns))


def test_load_rejects_missing_or_partially_overwritten_model(
    spark, analysis, model, tmp_path
):
    with pytest.raises(FileNotFoundError):
        DifficultyModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    analysis.training.cross_validation.models[0].write().overwrite().save(
        str(tmp_path / "trees")
    )
    with pytest.raises(ValueError, match="partly replaced"):
        DifficultyModel.load(spark, str(tmp_path))


def test_training_handles_tiny_dataset_without_positive_labels(spark):
    flights_df = build_model_features(
        feeds(spark, [make_flight(day=day(n), ground=None) for n in range(4)])
    )
    training_result = train_model(flights_df, TINY_SETTINGS)
    report = collect_single_row(
        model_report(training_result.model.score(flights_df), training_result)
    )
    assert (
        report["threshold"],
        report["cv_roc_auc"],
        report["test_blended_recall"],
    ) == (0.5, None, 0)


def test_scenario_rescoring_matches_full_feature_rebuild(
    learnable_feeds, analysis, model
):
    shifts_by_scenario = {
        row.scenario: row
        for row in compute_score_shifts(
            analysis.features, model.score, model.threshold
        ).collect()
    }
    target_ground_time = "ceil(minimum_turn_minutes * 1.2)"
    is_short_turn = f"minimum_turn_minutes > 0 AND {GROUND_TIME} < {target_ground_time}"
    flights_df = with_columns(
        learnable_feeds.flights,
        changed=is_short_turn,
        **{GROUND_TIME: f"IF({is_short_turn}, {target_ground_time}, {GROUND_TIME})"},
    )
    rebuilt_df = build_model_features(
        replace(learnable_feeds, flights=flights_df), analysis.rollups.loads()
    )
    before_pdf = (
        analysis.scored.where(is_short_turn).select(BLENDED, PREDICTION).toPandas()
    )
    after_pdf = (
        model.score(rebuilt_df).where("changed").select(BLENDED, PREDICTION).toPandas()
    )

    shift = shifts_by_scenario["lift_ratio"]
    assert (shift.flights, shift.changed_flights) == (
        analysis.features.count(),
        len(before_pdf),
    )
    assert [shift.median_before, shift.median_after] == pytest.approx(
        [before_pdf[BLENDED].median(), after_pdf[BLENDED].median()]
    )
    assert shift.alert_rate_shift == pytest.approx(
        after_pdf[PREDICTION].mean() - before_pdf[PREDICTION].mean()
    )
    assert (
        shifts_by_scenario["add_15_minutes"].changed_flights
        == analysis.features.dropna(subset=[GROUND_TIME]).count()
    )


def test_no_op_scenario_still_returns_a_row(analysis, model):
    row = collect_single_row(
        compute_score_shifts(
            analysis.features, model.score, model.threshold, {"as_is": GROUND_TIME}
        )
    )
    assert (row["changed_flights"], row["median_shift"], row["alert_rate_after"]) == (
        0,
        None,
        None,
    )


def test_logistic_weights_are_normalised_and_zero_for_constant_features(
    analysis, model
):
    flights_df = with_columns(
        analysis.features, is_weekend="true", load_factor="double(NULL)"
    )
    split = model.scorer.split
    train_df = flights_df.where(split.is_training)
    holdout_df = flights_df.where(split.is_holdout)
    weights_pdf = alternatives.logistic_weights(train_df, holdout_df).toPandas()
    assert sorted(weights_pdf["feature"]) == sorted(MODEL_FEATURES)
    assert weights_pdf["weight_share"].sum() == pytest.approx(1)
    assert weights_pdf.sort_values("position")["weight_share"].is_monotonic_decreasing
    assert weights_pdf.set_index("feature")["coefficient"][
        ["is_weekend", "load_factor"]
    ].tolist() == [0, 0]


def test_logistic_weights_converge_to_optimum_despite_outliers(analysis, model):
    split = model.scorer.split
    split_dfs = analysis.features.where(split.is_training), analysis.features.where(
        split.is_holdout
    )
    weights_pdf = (
        alternatives.logistic_weights(*split_dfs)
        .toPandas()
        .set_index("feature")
        .loc[list(MODEL_FEATURES)]
    )

    train_pdf, holdout_pdf = (
        df.select(LABEL, *MODEL_FEATURES).toPandas().astype(float) for df in split_dfs
    )
    train_labels = train_pdf.pop(LABEL)
    holdout_labels = holdout_pdf.pop(LABEL)
    means = train_pdf.mean()
    scaled_train_pdf, scaled_holdout_pdf = (
        ((pdf - means) / train_pdf.fillna(means).std()).fillna(0)
        for pdf in (train_pdf, holdout_pdf)
    )
    expected_coefficients = brute_force.fit_ridge_logistic(
        scaled_train_pdf.to_numpy(),
        train_labels.to_numpy(),
        alternatives.LOGISTIC_PENALTY,
    )
    assert weights_pdf["coefficient"].tolist() == pytest.approx(
        expected_coefficients, abs=0.01
    )
    expected_auc = brute_force.roc_auc(
        holdout_labels, scaled_holdout_pdf @ weights_pdf["coefficient"]
    )
    assert (
        weights_pdf["holdout_roc_auc"].tolist() == pytest.approx([expected_auc] * 61)
        and expected_auc >= 0.75
    )


def test_logistic_model_meets_minimum_holdout_auc(spark):
    weights_pdf = modelling.logistic_weights(
        spark, get_shared_tables_dir("sf0.01")
    ).toPandas()
    assert weights_pdf["holdout_roc_auc"].min() >= 0.75


def test_learner_that_cannot_split_ranks_last(analysis, model):
    training_set = TrainingSet.of(
        analysis.features.where(model.scorer.split.is_training)
    )
    learners = {
        "blind": replace(TINY_SETTINGS, min_leaf_rows=10**6),
        "forest": alternatives.ForestSettings(trees=5, depth=3),
    }
    leaderboard = alternatives.compare_learners(
        training_set, analysis.training.cross_validation.folds, learners
    ).collect()
    assert [(row.position, row.candidate, row.is_best) for row in leaderboard] == [
        (1, "forest", True),
        (2, "blind", False),
    ]
    assert {row.flights for row in leaderboard} == {training_set.rows.count()}


def test_late_departure_model_beats_random_baseline(spark):
    predictions_pdf = modelling.late_departure_model(
        spark, get_shared_tables_dir("sf0.1"), BoostingSettings(trees=10)
    ).toPandas()
    labelled_holdout_pdf = predictions_pdf[
        (predictions_pdf[SPLIT] == "test") & predictions_pdf["left_late"].notna()
    ]
    assert predictions_pdf["late_probability"].between(0, 1).all()
    assert (
        brute_force.roc_auc(
            labelled_holdout_pdf["left_late"], labelled_holdout_pdf["late_probability"]
        )
        >= 0.6
    )


def test_late_departure_model_has_no_post_departure_leakage(spark, odd_dir, tmp_path):
    assert set(POST_DEPARTURE_FEATURES) < set(MODEL_FEATURES)
    tables = {feed: read_rows(odd_dir, feed) for feed in FEED_SCHEMAS}
    for row in tables["flight_level"]:
        if row[DAY] is None or row[DAY] >= day(9):
            row |= {
                ACTUAL_DEPARTURE: None,
                ACTUAL_ARRIVAL: "2024-04-01T00:00:00Z",
                "actual_ground_time_minutes": 1,
            }
    data_dirs = (odd_dir, write_tables(tmp_path, **tables))
    original_df, modified_df = (
        modelling.late_departure_model(spark, data_dir, TINY_SETTINGS).drop("left_late")
        for data_dir in data_dirs
    )
    assert_same_rows(original_df, modified_df)


def test_model_matrix_preserves_nulls(spark, tmp_path):
    empty_tables = dict.fromkeys(
        ["pnr_flight_level", "pnr_remarks", "bag_level", "airports"], []
    )
    data_dir = write_tables(
        tmp_path,
        flight_level=[make_flight(ground=35), make_flight(day=day(1))],
        **empty_tables,
    )
    row = collect_single_row(
        modelling.model_matrix(spark, data_dir).where(f"{SPLIT} = 'train'")
    )
    assert tuple(row)[7:] == MODEL_FEATURES and len(MODEL_FEATURES) == 61
    assert (row["turn_shortfall_flag"], row["total_pax"], row["avg_pnr_size"]) == (
        1,
        0,
        None,
    )
