"""Statistical expressions that return null when undefined, instead of an error or floating-point noise."""

from rampwatch.functions.literals import double
from rampwatch.functions.numeric import clip, safe_divide

NEGLIGIBLE_PROBABILITY = 1e-100


def fraction_if(condition: str) -> str:
    """Aggregate: the fraction of all rows where ``condition`` is true."""
    return f"avg(IF({condition}, 1D, 0D))"


def bool_or(condition: str) -> str:
    """Aggregate: whether ``condition`` is true for any row; never null for a non-empty group."""
    return f"bool_or(coalesce({condition}, false))"


def sum_if(condition: str, value: str) -> str:
    """Aggregate: the sum of ``value`` where ``condition`` is true, or 0 if no rows match."""
    return f"coalesce(sum(IF({condition}, {value}, NULL)), 0)"


def mean_if(condition: str, value: str) -> str:
    """Aggregate: the mean of ``value`` where ``condition`` is true."""
    return f"avg(IF({condition}, {value}, NULL))"


def sample_variance(value: str) -> str:
    """Aggregate: the sample variance; exactly 0 for constant input despite rounding error in merged partial sums."""
    return (
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, var_samp({value}))"
    )


def pearson(x: str, y: str) -> str:
    """Aggregate: the Pearson correlation over rows where both values are non-null; null if either is constant."""

    def has_variance(value: str, other: str) -> str:
        paired = f"IF({other} IS NULL, NULL, {value})"
        return f"min({paired}) < max({paired})"

    correlation = safe_divide(
        f"regr_sxy({y}, {x})", f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    )
    return f"IF({has_variance(x, y)} AND {has_variance(y, x)}, {clip(correlation, -1, 1)}, NULL)"


def partial_correlation(xy: str, xz: str, yz: str) -> str:
    """Compute the correlation of x and y controlling for z, from the three pairwise correlations."""
    return safe_divide(
        f"{xy} - {xz} * {yz}", f"sqrt((1 - {xz} * {xz}) * (1 - {yz} * {yz}))"
    )


def zero_if_negligible(value: str) -> str:
    """Replace a tail probability with 0 if it is too small to be numerically meaningful."""
    return f"IF({value} < {double(NEGLIGIBLE_PROBABILITY)}, 0D, {value})"


def student_t_two_sided_p_value(t: str, dof: str) -> str:
    """Compute the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom.

    Uses the regularised incomplete beta function from the Commons Math library that ships with Spark.
    """
    beta_args = f"{dof} / ({dof} + {t} * {t}), {dof} / 2, 0.5D"
    p_value = f"java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta', {beta_args})"
    return f"IF({t} IS NULL OR {dof} IS NULL, NULL, CAST({p_value} AS DOUBLE))"
