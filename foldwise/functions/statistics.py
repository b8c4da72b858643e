"""Statistical SQL expressions. Undefined results are null, never NaN or an error."""

from __future__ import annotations

from foldwise.functions.sql import number

UNDERFLOW_THRESHOLD = 1e-300


def is_non_constant(x: str) -> str:
    """Aggregate: check if ``x`` has multiple distinct values. Merged variances of a constant are not exactly zero."""
    return f"(min({x}) < max({x}))"


def sample_std(x: str) -> str:
    """Aggregate: compute the sample standard deviation. Null for fewer than two values."""
    return f"IF(count({x}) < 2, NULL, IF({is_non_constant(x)}, stddev_samp({x}), 0D))"


def sample_skewness(x: str) -> str:
    """Aggregate: compute the bias-corrected skewness. Null for fewer than three values; 0 for a constant."""
    n = f"double(count({x}))"
    return f"IF({n} < 3, NULL, IF({is_non_constant(x)}, skewness({x}) * sqrt({n} * ({n} - 1)) / ({n} - 2), 0D))"


def sample_kurtosis(x: str) -> str:
    """Aggregate: compute the bias-corrected excess kurtosis. Null for fewer than four values; 0 for a constant."""
    n = f"double(count({x}))"
    corrected = f"({n} - 1) / (({n} - 2) * ({n} - 3)) * (({n} + 1) * kurtosis({x}) + 6)"
    return f"IF({n} < 4, NULL, IF({is_non_constant(x)}, {corrected}, 0D))"


def pearson(x: str, y: str) -> str:
    """Aggregate: compute the Pearson correlation over rows with non-null ``x``; ``y`` must be non-null there too."""
    y = f"IF({x} IS NULL, NULL, double({y}))"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({is_non_constant(x)} AND {is_non_constant(y)}, {r}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def f1_score(tp: str, fp: str, n_positive: str) -> str:
    """Compute the positive-class F1 score from the true positive, false positive and actual positive counts."""
    return ratio(f"2 * ({tp})", f"({tp}) + ({fp}) + ({n_positive})")


def exact_product(a: str, b: str) -> str:
    """Multiply two counts as decimals, since the product can overflow a long and lose precision as a double."""
    return f"(CAST({a} AS DECIMAL(15, 0)) * CAST({b} AS DECIMAL(15, 0)))"


def mutual_information_term(
    cell_count: str, row_total: str, column_total: str, total: str
) -> str:
    """Compute one contingency table cell's contribution to the mutual information, in nats."""
    lift = (
        f"double({cell_count}) * ({total}) / (double({row_total}) * ({column_total}))"
    )
    return f"IF({cell_count} > 0, ({cell_count}) / ({total}) * ln({lift}), 0D)"


def flush_to_zero(x: str) -> str:
    """Replace values below ``UNDERFLOW_THRESHOLD`` with 0, since their digits are numerical noise."""
    return f"IF({x} < {number(UNDERFLOW_THRESHOLD)}, 0D, {x})"


def chi2_tail(statistic: str) -> str:
    """Compute the chi-squared upper-tail probability for one degree of freedom, using Spark's bundled Commons Math."""
    return f"double(reflect('org.apache.commons.math3.special.Erf', 'erfc', sqrt({statistic} / 2)))"


def normal_density(x: str, mean: str, std: str) -> str:
    """Evaluate the normal probability density function at ``x``."""
    z = f"(({x} - {mean}) / {std})"
    return f"(exp(-{z} * {z} / 2) / ({std} * sqrt(2 * pi())))"


def digamma(x: str) -> str:
    """Approximate the digamma function for ``x >= 1`` using six recurrence steps and an asymptotic series."""
    z = f"double({x} + 6)"
    series = f"ln({z}) - 1 / (2 * {z}) - (1 / 12 - (1 / 120 - 1 / (252 * {z} * {z})) / ({z} * {z})) / ({z} * {z})"
    return f"({series} - {' - '.join(f'1 / ({x} + {step})' for step in range(6))})"


def array_mean(values: str) -> str:
    """Compute the mean of an array, summing in array order so that the result is exactly reproducible."""
    return f"try_divide(aggregate({values}, 0D, (total, item) -> total + item), size({values}))"


def array_std(values: str, ddof: int) -> str:
    """Compute the population (``ddof=0``) or sample (``ddof=1``) standard deviation of an array."""
    initial = f"named_struct('mean', {array_mean(values)}, 'squares', 0D)"
    merge = "(s, item) -> named_struct('mean', s.mean, 'squares', s.squares + (item - s.mean) * (item - s.mean))"
    return f"sqrt(try_divide(aggregate({values}, {initial}, {merge}).squares, greatest(size({values}) - {ddof}, 0)))"


def array_standard_error(values: str) -> str:
    """Compute the sample standard error of an array's mean."""
    return f"try_divide({array_std(values, ddof=1)}, sqrt(size({values})))"


def rounded_desc_order(metric: str, ties: str = "feature") -> str:
    """Build a descending sort order on ``metric``, rounded to ignore floating-point noise; ``ties`` breaks ties."""
    return f"round({metric}, 9) DESC NULLS LAST, {ties}"
