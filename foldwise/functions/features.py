"""Feature engineering expressions and the named feature sets used for training.

The expressions expect missing values to be null, as provided by the sources. A derived value is null when
any feature it uses is missing; flags are never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from foldwise.functions.sql import number

FEATURES = tuple(f"f{index:02d}" for index in range(16))

# Features with label-dependent missingness, heavy-tailed features and uncorrupted features.
INFORMATIVE_NULL_FEATURES = ("f11", "f15")
HEAVY_TAILED_FEATURES = ("f09", "f15")
CLEAN_FEATURES = (*FEATURES[:9], "f12")

MISSING_STRATA = ("none", "one", "both")


def missing_flag(x: str) -> str:
    """Return 1 if ``x`` is null, otherwise 0."""
    return f"int({x} IS NULL)"


def missing_count(columns: Sequence[str] = INFORMATIVE_NULL_FEATURES) -> str:
    """Count the nulls across ``columns`` in each row."""
    return f"({' + '.join(map(missing_flag, columns))})"


def missing_stratum(columns: Sequence[str] = INFORMATIVE_NULL_FEATURES) -> str:
    """Return 'none' if none of ``columns`` are null, 'both' if all are, and 'one' otherwise."""
    return f"CASE {missing_count(columns)} WHEN 0 THEN 'none' WHEN {len(columns)} THEN 'both' ELSE 'one' END"


def missing_mask(columns: Sequence[str]) -> str:
    """Build a bitmask in which bit ``i`` is set when the ``i``-th column is null."""
    return " + ".join(
        f"{missing_flag(column)} * {1 << bit}" for bit, column in enumerate(columns)
    )


def signed_log(x: str) -> str:
    """Apply a signed log transform, which compresses heavy tails while preserving sign and order."""
    return f"signum({x}) * log1p(abs({x}))"


def positive_part(x: str) -> str:
    """Return the larger of ``x`` and 0. Unlike ``greatest``, this propagates nulls."""
    return f"IF({x} <= 0, 0D, {x})"


def above(x: str, threshold: float) -> str:
    """Return 1 if ``x`` is non-null and exceeds ``threshold``, otherwise 0."""
    return f"IF({x} > {number(threshold)}, 1, 0)"


def logit(score: str, eps: float = 1e-6) -> str:
    """Compute the log-odds of a score, clipping it to ``[eps, 1 - eps]`` to keep the result finite."""
    low, high = number(eps), number(1 - eps)
    p = f"CASE WHEN {score} < {low} THEN {low} WHEN {score} > {high} THEN {high} ELSE {score} END"
    return f"ln({p} / (1 - {p}))"


def row_mean(columns: Sequence[str]) -> str:
    """Compute the row-wise mean of ``columns``."""
    return f"(({' + '.join(columns)}) / {len(columns)})"


# Transforms that apply to any feature, keyed by name suffix: ``f12_sq`` is the square of ``f12``.
FEATURE_TRANSFORMS = {
    "val": lambda x: x,
    "raw": lambda x: x,
    "abs": lambda x: f"abs({x})",
    "sq": lambda x: f"({x} * {x})",
    "cube": lambda x: f"({x} * {x} * {x})",
    "sign": lambda x: f"signum({x})",
    "pos": positive_part,
    "neg": lambda x: positive_part(f"-{x}"),
    "abslog": lambda x: f"log1p(abs({x}))",
    "slog": signed_log,
    "missing": missing_flag,
}

_ANY_MISSING = f"int({missing_count()} > 0)"

# Features with custom expressions: missing-value flags, interactions and threshold bins.
COMPOSITE_FEATURES = {
    "m11": missing_flag("f11"),
    "m15": missing_flag("f15"),
    "both_miss": f"int({missing_count()} = 2)",
    "any_miss": _ANY_MISSING,
    "miss_count": missing_count(),
    "f12_x_miss": f"f12 * {_ANY_MISSING}",
    "f12_x_nomiss": f"f12 * (1 - {_ANY_MISSING})",
    "f12abs_x_miss": f"abs(f12) * {_ANY_MISSING}",
    "f08_x_miss": f"f08 * {_ANY_MISSING}",
    "f13_x_miss": f"f13 * {_ANY_MISSING}",
    "f12_x_f08": "f12 * f08",
    "f12_x_f13": "f12 * f13",
    "f12_high": above("f12", 0.5),
    "f12_vhigh": above("f12", 1.0),
}


def resolve_feature_expr(name: str) -> str:
    """Resolve a feature name to its SQL expression: a composite feature, a suffix transform or a plain column."""
    if name in COMPOSITE_FEATURES:
        return COMPOSITE_FEATURES[name]
    feature, _, suffix = name.rpartition("_")
    return (
        FEATURE_TRANSFORMS[suffix](feature)
        if feature and suffix in FEATURE_TRANSFORMS
        else name
    )


def with_squares(features: Sequence[str]) -> tuple[str, ...]:
    """Return the names in ``features`` followed by the names of their squared terms."""
    return (*features, *(f"{feature}_sq" for feature in features))


def _names(names: str) -> tuple[str, ...]:
    return tuple(names.split())


MISSING_FLAGS = _names("m11 m15 both_miss")
ALL_MISSING_FLAGS = MISSING_FLAGS + _names("any_miss miss_count")

RAW_INPUTS = FEATURES + MISSING_FLAGS
BASE_INPUTS = MISSING_FLAGS + _names(
    "f03 f04 f08 f10 f11_val f12 f13 f14 f09_slog f15_slog"
)
EXTENDED_INPUTS = ALL_MISSING_FLAGS + _names(
    "f00 f01 f03 f04 f08 f10 f12 f13 f14 f11_val f12_x_miss f12_x_nomiss f08_x_miss f12_sq f12_x_f08 "
    "f09_slog f15_slog f12_high f12_vhigh"
)
DIAGNOSTIC_INPUTS = ALL_MISSING_FLAGS + _names(
    "f00 f01 f02 f03 f04 f05 f06 f07 f08 f09_slog f10 f11_val f12 f13 f14 f15_slog f12_sq f12_abs f12_x_miss"
)
RICH_INPUTS = ALL_MISSING_FLAGS + _names(
    "f12 f12_abs f12_sq f12_cube f12_pos f12_neg f13 f13_abs f13_sq f13_sign f10 f10_abs f14 f08 f08_abs f08_sq "
    "f11_val f11_abs f11_sign f15_slog f15_sign f15_abslog f09_slog f12_x_f13 f12_x_miss f12abs_x_miss f13_x_miss "
    "f00 f01 f02 f03 f04 f05 f06 f07"
)
SELECTION_START = MISSING_FLAGS + _names(
    "f12 f12_sq f08 f10 f13 f14 f11_val f15_slog f09_slog"
)
SELECTION_CANDIDATES = _names(
    "f12_abs f12_pos f13_abs f13_sign f08_abs f08_sq f11_abs f11_sign f15_sign f12_x_f13 f12_x_miss f12abs_x_miss"
)
FINAL_INPUTS = (*SELECTION_START, "f11_abs")
