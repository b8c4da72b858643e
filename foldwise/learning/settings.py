"""Default learners, hyperparameter grids and search spaces for the training jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import fields, replace

from foldwise.learning.fits import Learner
from foldwise.learning.logistic import Logistic
from foldwise.learning.network import Network
from foldwise.learning.search import Range, SearchSpace
from foldwise.learning.spark_ml import GradientBoosted
from foldwise.learning.trees import Boosting, Forest, TreeLearner

log = logging.getLogger(__name__)

STANDARD_BOOSTER = Boosting(
    n_trees=400, max_depth=4, learning_rate=0.05, positive_weight=9
)
SELECTION_BOOSTER = replace(STANDARD_BOOSTER, n_trees=250)
WEIGHTED_BOOSTER = Boosting(
    n_trees=300, max_depth=5, learning_rate=0.1, positive_weight=9
)

# Untuned defaults for the three stacked boosters, keyed by their column names in the score cache: a baseline,
# one with large leaves and few features per split, and one with coarse bins and strong L2 regularisation.
STACK_BOOSTERS = {
    "xgb": Boosting(400, 4, 0.03),
    "lgbm": Boosting(500, 5, 0.03, column_share=0.3, min_leaf_rows=20),
    "cat": Boosting(500, 5, 0.03, l2=3, max_bins=16),
}

RAW_INPUT_BOOSTER = Boosting(
    700, 5, learning_rate=0.085, positive_weight=6.7, subsample=0.95, min_leaf_rows=15
)
RANDOMISED_FOREST = Forest(
    500, max_depth=30, min_leaf_rows=1, split_inputs=3, subsample=0.3
)
LINEAR_BASELINE = Logistic(balanced=True, standardise=True)

FIRST_MODELS = {
    "logistic": Logistic(balanced=True),
    "forest": Forest(n_trees=300, max_depth=10, min_leaf_rows=5),
    "boosted": Boosting(n_trees=200, max_depth=4, learning_rate=0.1, positive_weight=1),
    "network": Network(hidden=(64, 32)),
}
BASE_LEARNERS = {
    "logistic": Logistic(balanced=True),
    "forest": Forest(n_trees=500, max_depth=12),
    "boosted": STANDARD_BOOSTER,
    "network": Network(hidden=(128, 64)),
}
UNTUNED_STACK_LEARNERS = {
    "mlp": BASE_LEARNERS["network"],
    "rf": BASE_LEARNERS["forest"],
}

CURVE_BOOSTERS = {
    "base": STANDARD_BOOSTER,
    **{
        f"rate_{rate}": replace(STANDARD_BOOSTER, learning_rate=rate)
        for rate in (0.01, 0.1, 0.15)
    },
    "min_child_weight_8": replace(STANDARD_BOOSTER, min_child_weight=8),
    "gamma_0.4": replace(STANDARD_BOOSTER, gamma=0.4),
}

# Positional arguments: n_trees, max_depth, learning_rate, positive_weight, subsample.
BOOSTER_GRID = (
    Boosting(300, 4, 0.05, 9, 0.8),
    Boosting(500, 5, 0.03, 9, 0.7),
    Boosting(400, 6, 0.05, 8, 0.8),
    Boosting(300, 3, 0.1, 10, 0.9),
    Boosting(600, 4, 0.02, 9, 0.8),
    Boosting(400, 5, 0.05, 7, 0.85),
)

# The first three BOOSTER_GRID entries, with fewer features per split and different minimum leaf sizes.
LEAFY_GRID = tuple(
    replace(booster, column_share=0.3, min_leaf_rows=min_rows)
    for booster, min_rows in zip(BOOSTER_GRID, (10, 20, 5))
)

# Hidden layer sizes and regularisation strength.
NETWORK_GRID = (
    Network((128, 64), alpha=0.001),
    Network((256, 128, 64), alpha=0.0005),
    Network((64, 32, 16), alpha=0.01),
    Network((128, 64, 32), alpha=0.001),
    Network((512, 256, 128), alpha=0.0001),
    Network((64, 64), alpha=0.005),
    Network((128,), alpha=0.01),
    Network((256, 128), alpha=0.001),
)

# The four learner types in the weighted blend, in the same order as the blend weights.
BLEND_GRIDS = {
    "boosted": BOOSTER_GRID,
    "network": NETWORK_GRID,
    "forest": (BASE_LEARNERS["forest"],),
    "leafy": LEAFY_GRID,
}

_RANGES = {
    "n_trees": Range(200, 700, step=50),
    "max_depth": Range(3, 7, step=1),
    "learning_rate": Range(0.01, 0.15, logarithmic=True),
    "positive_weight": Range(5, 12),
}
_SAMPLING_RANGES = {"subsample": Range(0.6, 1), "column_share": Range(0.3, 0.8)}

BOOSTER_SPACE = SearchSpace(
    STACK_BOOSTERS["lgbm"], _RANGES | {"subsample": Range(0.6, 1)}
)
STACK_SPACES = {
    "xgb": SearchSpace(
        STACK_BOOSTERS["xgb"],
        _RANGES
        | _SAMPLING_RANGES
        | {"min_child_weight": Range(1, 8), "gamma": Range(0, 0.4)},
    ),
    "lgbm": SearchSpace(
        STACK_BOOSTERS["lgbm"],
        _RANGES | _SAMPLING_RANGES | {"min_leaf_rows": Range(5, 40, step=1)},
    ),
    "cat": SearchSpace(
        STACK_BOOSTERS["cat"],
        _RANGES | {"n_trees": Range(200, 600, step=50), "l2": Range(1, 10)},
        n_trials=25,
    ),
}

# Maps XGBoost, LightGBM and CatBoost parameter names to ours, so that their parameter files can be reused.
PARAMETER_ALIASES = {
    "n_estimators": "n_trees",
    "iterations": "n_trees",
    "depth": "max_depth",
    "scale_pos_weight": "positive_weight",
    "colsample_bytree": "column_share",
    "min_child_samples": "min_leaf_rows",
    "reg_alpha": "l1",
    "reg_lambda": "l2",
    "l2_leaf_reg": "l2",
}
# Parameters from those libraries that do not apply to level-wise tree growth.
UNSUPPORTED_PARAMETERS = {"num_leaves"}

_PARAMETER_TYPES = {field.name: type(field.default) for field in fields(Boosting)}


def is_supported_parameter(parameter: str) -> bool:
    """Return whether a name in a tuned-parameter file is a booster parameter or an alias of one."""
    return PARAMETER_ALIASES.get(parameter, parameter) in _PARAMETER_TYPES


def with_parameters(
    booster: Boosting, parameters: Mapping[str, float | None]
) -> Boosting:
    """Apply one model's entry from a tuned-parameter file to ``booster``; nulls keep the existing values.

    Parameters in ``UNSUPPORTED_PARAMETERS`` are skipped with a warning, and unknown names raise ``ValueError``.
    """
    overrides = {
        PARAMETER_ALIASES.get(name, name): value
        for name, value in parameters.items()
        if value is not None
    }
    if unknown := overrides.keys() - _PARAMETER_TYPES.keys() - UNSUPPORTED_PARAMETERS:
        raise ValueError(f"Unknown booster parameters: {sorted(unknown)}")
    if skipped := overrides.keys() & UNSUPPORTED_PARAMETERS:
        log.warning("The booster has no settings like %s", sorted(skipped))
    return replace(
        booster,
        **{
            name: _PARAMETER_TYPES[name](value)
            for name, value in overrides.items()
            if name in _PARAMETER_TYPES
        },
    )


def tuned_booster(model_name: str, parameters: Mapping[str, float | None]) -> Boosting:
    """Return the model's default booster with its tuned parameters applied."""
    return with_parameters(STACK_BOOSTERS.get(model_name, STANDARD_BOOSTER), parameters)


def scale_learner(learner: Learner, budget: float) -> Learner:
    """Return the learner with its tree count multiplied by ``budget``, for a quicker or a more thorough run."""
    if not isinstance(learner, (TreeLearner, GradientBoosted)):
        return learner
    return replace(learner, n_trees=_scaled(learner.n_trees, budget))


def scale_search_spaces(
    spaces: Mapping[str, SearchSpace], budget: float
) -> dict[str, SearchSpace]:
    """Return the search spaces with their tree counts multiplied by ``budget``."""

    def scale_space(space: SearchSpace) -> SearchSpace:
        ranges = dict(space.ranges)
        if tree_range := ranges.get("n_trees"):
            ranges["n_trees"] = Range(
                *(
                    _scaled(n, budget)
                    for n in (tree_range.low, tree_range.high, tree_range.step)
                )
            )
        return space._replace(
            learner=scale_learner(space.learner, budget), ranges=ranges
        )

    return {name: scale_space(space) for name, space in spaces.items()}


def _scaled(n_trees: int, budget: float) -> int:
    return max(round(n_trees * budget), 1)
