"""End-to-end analysis pipeline that turns the five feeds into flight rankings, explanations and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession

from rampwatch.functions.literals import quoted, text
from rampwatch.model import explanations
from rampwatch.model.classifier import BoostingSettings
from rampwatch.model.explanations import Explainer
from rampwatch.model.training import Training, model_report, train_model
from rampwatch.operators import charts, evaluation, exploration, insights, validation
from rampwatch.operators.costs import DEFAULT_COSTS, CostAssumptions, cost_benefit
from rampwatch.operators.export import export_rows
from rampwatch.operators.features import (
    Feeds,
    Rollups,
    add_index_percentile,
    build_model_features_and_rollups,
    rank_with_pruned_columns,
)
from rampwatch.operators.frames import union_by_name, aggregate_by
from rampwatch.operators.rules import DEFAULT_RULES, DifficultyRules
from rampwatch.operators.scoring import rank_within_days
from rampwatch.operators.splits import build_split_and_folds
from rampwatch.plans.costs import COST_REPORT
from rampwatch.plans.features import publish_tables, write_features
from rampwatch.plans.modelling import (
    IMPORTANCE_RESULT,
    sample_dependence,
    write_importances,
)
from rampwatch.plans.scoring import write_driver_deltas
from rampwatch.plans.statistics import STATISTICS_REPORT
from rampwatch.schema import BLENDED, DELAY, SPLIT
from rampwatch.session import checkpoint, run_concurrently
from rampwatch.sources import catalog
from rampwatch.sources.feeds import read_csv_feeds
from rampwatch.sources.outputs import OutputFolder

MODEL_FOLDER = "model"
MODEL_REPORT = "model_metrics"
SCORED_TABLE = "scored_flights"
EXPORT_RESULT = "flight_scores"
DESTINATION_RESULT = "destination_difficulty"
ACTIONS_REPORT = "recommended_actions"
VALIDATION_REPORT = "statistical_validation"

_HOLDOUT_FILTER = f"{SPLIT} = 'test'"


@dataclass
class Analysis:
    """Pipeline steps for one run. Shared intermediate results are computed lazily and cached."""

    features: DataFrame
    rollups: Rollups
    outputs: OutputFolder
    settings: BoostingSettings = BoostingSettings()
    assumptions: CostAssumptions = DEFAULT_COSTS
    rules: DifficultyRules = DEFAULT_RULES

    @classmethod
    def of(
        cls,
        feeds: Feeds,
        outputs: OutputFolder,
        settings: BoostingSettings = BoostingSettings(),
        assumptions: CostAssumptions = DEFAULT_COSTS,
        rules: DifficultyRules = DEFAULT_RULES,
        request_types: Sequence[str] = (),
    ) -> "Analysis":
        """Create a run and compute its features. Later steps do not re-read the feeds."""
        # Fail fast, before reading the large feeds, if there are too few days to train on.
        build_split_and_folds(feeds.flights)
        return cls(
            *build_model_features_and_rollups(feeds, rules, request_types),
            outputs,
            settings,
            assumptions,
            rules,
        )

    @cached_property
    def master(self) -> DataFrame:
        """The full feature table, including the difficulty index percentile."""
        return rank_with_pruned_columns(self.features, add_index_percentile)

    @cached_property
    def training(self) -> Training:
        """The training result. The model is trained once per run."""
        return train_model(self.features, self.settings, rules=self.rules)

    @cached_property
    def explainer(self) -> Explainer:
        """The tree explainer for the trained classifier."""
        return Explainer.of(self.training.model.scorer.classifier, self.features)

    @cached_property
    def scored(self) -> DataFrame:
        """The feature table with scores, alerts, classes, feature contributions and top drivers.

        Materialized as Parquet so that each report reads only the columns it needs.
        """
        master, explainer = run_concurrently(
            self.outputs.spark, lambda: self.master, lambda: self.explainer
        )
        with_drivers = explanations.add_top_drivers(
            explainer.explain(self.training.model.score(master)), explainer.features
        )
        return self.outputs.write_table(
            SCORED_TABLE, with_drivers.drop("driver_features", "driver_contributions")
        )

    @cached_property
    def ranked(self) -> DataFrame:
        """The scored rows with daily ranks, excluding the large feature contribution data."""
        return rank_with_pruned_columns(
            self.scored.drop("base_value", "contributions"), rank_within_days
        )

    def write_model(self, scored: DataFrame) -> DataFrame:
        """Save the model, and write and return its metrics report for ``scored``."""
        spark = self.outputs.spark
        training = self.training
        report, _ = run_concurrently(
            spark,
            lambda: self.outputs.write_report(
                MODEL_REPORT, model_report(scored, training)
            ),
            lambda: training.model.save(spark, self.outputs.path(MODEL_FOLDER)),
        )
        return report

    def write_scores(self) -> DataFrame:
        """Write and return the ranked export; also write the model, feature importances and cost report."""
        outputs, scored = self.outputs, self.scored
        export, *_ = run_concurrently(
            outputs.spark,
            lambda: outputs.write_csv(EXPORT_RESULT, export_rows(self.ranked)),
            lambda: self.write_model(scored),
            lambda: write_importances(scored, outputs),
            lambda: outputs.write_report(
                COST_REPORT,
                cost_benefit(scored.filter(_HOLDOUT_FILTER), self.assumptions),
            ),
        )
        return export

    def write_charts(self) -> None:
        """Write the data for every chart. The cost and importance charts depend on :meth:`write_scores` output."""
        scored, explainer = self.scored, self.explainer
        chart_builders = {
            "model_charts": lambda: build_chart_data(scored, self.outputs).orderBy(
                "chart", "position"
            ),
            "delay_histogram": lambda: exploration.histogram(scored, DELAY).orderBy(
                "bin"
            ),
            "delay_density": lambda: exploration.density(scored, DELAY).orderBy(
                "point"
            ),
            "load_delay_grid": lambda: exploration.load_delay_grid(scored),
            "class_profile": lambda: insights.class_profile(scored),
            "buffer_dependence": lambda: sample_dependence(scored, explainer),
        }

        def write_chart(name: str) -> None:
            self.outputs.write_csv(f"charts/{name}", chart_builders[name]())

        run_concurrently(
            self.outputs.spark, *(partial(write_chart, name) for name in chart_builders)
        )

    def publish(self) -> dict[str, DataFrame]:
        """Create or replace the three tables that SQL files run against, and return them by name."""
        return publish_tables(
            self.training.cross_validation.predict(self.ranked),
            self.rollups,
            self.outputs,
        )


def build_chart_data(scored: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Build model chart data from the holdout and saved reports, skipping any chart whose report is missing."""
    holdout = scored.filter(_HOLDOUT_FILTER)
    chart_dfs = [charts.calibration_charts(holdout), charts.confusion_chart(holdout)]
    cost_schema = ", ".join(f"{name} DOUBLE" for name in charts.COST_BARS.values())
    if (cost_report := outputs.read_report(COST_REPORT, cost_schema)) is not None:
        chart_dfs.append(charts.cost_chart(cost_report))
    if (
        importances := outputs.read_csv(IMPORTANCE_RESULT, ["feature", "mean_abs_shap"])
    ) is not None:
        chart_dfs.append(charts.importance_chart(importances))
    return union_by_name(chart_dfs)


def write_destinations(scored: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the per-destination summary, sorted by descending difficulty."""
    return outputs.write_csv(
        DESTINATION_RESULT,
        insights.hardest_first(insights.destination_difficulty(scored)),
    )


def write_recommendations(scored: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the destination and feature summaries, and the recommended actions derived from them."""
    destinations, deltas = run_concurrently(
        outputs.spark,
        partial(write_destinations, scored, outputs),
        partial(write_driver_deltas, scored, outputs),
    )
    return outputs.write_report(
        ACTIONS_REPORT, insights.recommend_actions(destinations, deltas)
    )


def write_validation(
    scored: DataFrame, importances: DataFrame, threshold: float, outputs: OutputFolder
) -> DataFrame:
    """Write a nested report that validates the trained score against actual delays."""
    weights_expr = "sort_array(collect_list(struct(position, feature, weight)))"
    section_builders = {
        "correlation": lambda: validation.compute_correlations(scored, BLENDED, DELAY),
        "class_test": lambda: validation.run_class_delay_ttest(scored),
        "top_decile": lambda: validation.compute_top_decile_delay(scored),
        "holdout": lambda: evaluation.curve_metrics(
            evaluation.score_curve(scored.filter(_HOLDOUT_FILTER), BLENDED), threshold
        ),
        "features": lambda: aggregate_by(
            explanations.top_weights(importances), top_weights=weights_expr
        ),
    }

    def build_section_struct(name: str) -> Column:
        return (
            checkpoint(section_builders[name]())
            .selectExpr("struct(*)")
            .scalar()
            .alias(name)
        )

    columns = run_concurrently(
        outputs.spark,
        *(partial(build_section_struct, name) for name in section_builders),
    )
    return outputs.write_report(
        VALIDATION_REPORT, outputs.spark.range(1, numPartitions=1).select(*columns)
    )


def count_output_rows(
    tables: Mapping[str, DataFrame], results: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count of each published table and SQL result, in write order."""
    entries = [("table", *entry) for entry in tables.items()] + [
        ("result", *entry) for entry in results.items()
    ]
    return union_by_name(
        aggregate_by(
            df,
            position=str(position),
            kind=text(kind),
            name=text(name),
            row_count="count(*)",
        )
        for position, (kind, name, df) in enumerate(entries, start=1)
    )


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = BoostingSettings(),
    sql_dir: str | None = None,
    assumptions: CostAssumptions = DEFAULT_COSTS,
    rules: DifficultyRules = DEFAULT_RULES,
    request_types: Sequence[str] = (),
) -> DataFrame:
    """Run the full pipeline on the five CSV feeds in ``input_dir`` and return ``flight_features``.

    ``assumptions`` set the alert costs. ``rules`` label and classify flights and are saved with the model.
    Each entry in ``request_types`` gets a feature column in addition to the four that the model uses.

    Each output is fully overwritten at a fixed path, so rerunning is safe, even after a partial
    failure. Settings, headers and SQL file syntax are validated before any
    expensive work starts.
    """
    explanations.require_explainable(settings.depth)
    scripts = catalog.read_scripts(spark, sql_dir)
    outputs = OutputFolder.at(spark, output_dir)
    analysis = Analysis.of(
        read_csv_feeds(spark, input_dir),
        outputs,
        settings,
        assumptions,
        rules,
        request_types,
    )
    scored = analysis.scored
    threshold = analysis.training.model.threshold
    importances = explanations.feature_importance(scored, analysis.explainer.features)

    def export_and_publish() -> dict[str, DataFrame]:
        analysis.write_scores()
        return run_concurrently(spark, analysis.publish, analysis.write_charts)[0]

    tables, *_ = run_concurrently(
        spark,
        export_and_publish,
        lambda: write_features(
            scored.select(*map(quoted, analysis.master.columns)),
            analysis.rollups,
            outputs,
        ),
        lambda: outputs.write_report(
            STATISTICS_REPORT, exploration.headline_statistics(scored)
        ),
        lambda: write_recommendations(scored, outputs),
        lambda: write_validation(scored, importances, threshold, outputs),
    )
    catalog.run_scripts(scripts, outputs)
    return tables["flight_features"]
