"""SQL expressions for parsing dataset ids and run ids."""

from __future__ import annotations

from foldwise.functions.sql import case_when, text

ID_BITS = 5

# Five bits allow 32 datasets, which bounds the size of any aggregate keyed by dataset and feature.
DATASET_IDS = tuple(format(index, f"0{ID_BITS}b") for index in range(2**ID_BITS))
ANCHOR_DATASET = "01111"
BASELINE_DATASET = "00000"

# Maps the first two bits of the dataset id to the feature that drives the label.
DRIVING_FEATURES = {"00": "f04", "01": "f12", "10": "f08", "11": "f00"}


def driving_feature(dataset_id: str = "dataset_id") -> str:
    """Return the name of the feature that drives the dataset's label."""
    return case_when(
        f"left({dataset_id}, 2)",
        {bits: text(name) for bits, name in DRIVING_FEATURES.items()},
    )


def driving_value(dataset_id: str = "dataset_id") -> str:
    """Return each row's value of the feature that drives the dataset's label."""
    return case_when(f"left({dataset_id}, 2)", DRIVING_FEATURES)


def id_bits(dataset_id: str = "dataset_id") -> str:
    """Split the dataset id into an array of bits, from left to right."""
    return f"CAST(split({dataset_id}, '') AS ARRAY<INT>)"


def id_number(dataset_id: str = "dataset_id") -> str:
    """Parse the dataset id as a binary integer."""
    return f"int(conv({dataset_id}, 2, 10))"


def run_slug(run_id: str) -> str:
    """Extract the experiment name from ``<date>_<time>_<name>``, or the last segment of a shorter id."""
    return f"element_at(split({run_id}, '_', 3), -1)"


def run_date(run_id: str) -> str:
    """Parse the date from the first eight digits of a run id."""
    return f"try_to_date(left({run_id}, 8), 'yyyyMMdd')"
