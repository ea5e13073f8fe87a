"""Statistical checks that the score, which is trained on rule-based labels, also tracks actual delays."""

from fractions import Fraction

from pyspark.sql import DataFrame

from rampwatch.functions.literals import double, text
from rampwatch.functions.numeric import safe_divide
from rampwatch.functions.statistics import (
    mean_if,
    pearson,
    sample_variance,
    student_t_two_sided_p_value,
    zero_if_negligible,
)
from rampwatch.operators.frames import with_columns, aggregate_by
from rampwatch.operators.ordering import (
    compute_exact_quantiles,
    rank_descending_per_day,
)
from rampwatch.schema import BLENDED, CLASS, DELAY
from rampwatch.session import checkpoint

TOP_DECILE = Fraction(9, 10)

# Passing a constant as the day expression produces a global ranking.
_ALL_DAYS = "true"


def compute_correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the Pearson and Spearman correlations of ``x`` and ``y`` where both are non-null."""
    pairs = checkpoint(df.select(x, y)).filter(f"{x} IS NOT NULL AND {y} IS NOT NULL")
    ranked = rank_descending_per_day(
        rank_descending_per_day(pairs, x, _ALL_DAYS, "_x_rank"), y, _ALL_DAYS, "_y_rank"
    )
    return aggregate_by(
        ranked,
        flights="count(*)",
        pearson=pearson(x, y),
        spearman=pearson("_x_rank", "_y_rank"),
    )


def run_class_delay_ttest(scored: DataFrame) -> DataFrame:
    """Run Welch's t-test on the mean delay of Difficult versus Easy flights and return one row."""
    delay_exprs = {
        name.lower(): f"IF({CLASS} = {text(name)}, {DELAY}, NULL)"
        for name in ("Difficult", "Easy")
    }
    summary = aggregate_by(
        scored,
        **{f"{name}_flights": f"count({delay})" for name, delay in delay_exprs.items()},
        **{
            f"mean_delay_{name}": f"avg({delay})" for name, delay in delay_exprs.items()
        },
        **{
            f"_{name}_noise": safe_divide(sample_variance(delay), f"count({delay})")
            for name, delay in delay_exprs.items()
        },
    )
    squared_std_error = "(_difficult_noise + _easy_noise)"
    dof_denominator = " + ".join(
        safe_divide(f"pow(_{name}_noise, 2)", f"{name}_flights - 1")
        for name in delay_exprs
    )
    test_stats = with_columns(
        summary,
        t_statistic=safe_divide(
            "mean_delay_difficult - mean_delay_easy", f"sqrt({squared_std_error})"
        ),
        degrees_of_freedom=safe_divide(f"pow({squared_std_error}, 2)", dof_denominator),
    ).drop("_difficult_noise", "_easy_noise")
    return with_columns(
        test_stats,
        p_value=zero_if_negligible(
            student_t_two_sided_p_value("t_statistic", "degrees_of_freedom")
        ),
    )


def compute_top_decile_delay(scored: DataFrame, score_col: str = BLENDED) -> DataFrame:
    """Return one row comparing the mean delay at or above the score's exact 90th percentile with the rest."""
    df = checkpoint(scored.select(score_col, DELAY))
    threshold = double(
        compute_exact_quantiles(df, score_col, {"threshold": TOP_DECILE}).first()[
            "threshold"
        ]
    )
    top_condition = f"{score_col} >= {threshold}"
    rest_condition = f"{score_col} < {threshold}"
    return aggregate_by(
        df,
        threshold=threshold,
        top_flights=f"count_if({top_condition})",
        rest_flights=f"count_if({rest_condition})",
        mean_delay_top_decile=mean_if(top_condition, DELAY),
        mean_delay_rest=mean_if(rest_condition, DELAY),
    )
