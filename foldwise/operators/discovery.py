"""Infer feature columns from the schemas of a labelled table and its exam table, regardless of column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from foldwise.functions.sql import case_when, with_derived_columns, quoted, text

FEATURE_COLUMNS = ("feature", "feature_a", "feature_b")


def numeric_columns(df: DataFrame) -> set[str]:
    """Return the names of the numeric columns."""
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def infer_column_roles(train: DataFrame, exam: DataFrame, label: str) -> dict[str, str]:
    """Map every column of either table to its role. A feature must be numeric in both tables."""
    if label not in train.columns:
        raise ValueError(f"The labelled table has no column {label!r}")
    columns_by_role = {
        "id": {"row_id"},
        "label": {label},
        "exam_only": {*exam.columns} - {*train.columns},
        "train_only": {*train.columns} - {*exam.columns},
        "feature": numeric_columns(train) & numeric_columns(exam),
    }
    return {
        name: next(
            (role for role, names in columns_by_role.items() if name in names),
            "unusable",
        )
        for name in train.columns + exam.columns
    }


class DiscoveredDataset:
    """A labelled table and its exam table, normalised to the schema that the operators expect.

    Features are cast to double, with null for missing values, and given aliases that sort in the same order as
    their original names. ``with_names`` restores the original names in a result.
    """

    def __init__(self, train: DataFrame, exam: DataFrame, label: str = "label") -> None:
        self.roles = infer_column_roles(train, exam, label)
        feature_names = sorted(
            name for name, role in self.roles.items() if role == "feature"
        )
        self._names = {
            f"x{index:06d}": name for index, name in enumerate(feature_names)
        }
        self.features = list(self._names)
        feature_exprs = [
            f"nanvl(double({quoted(name)}), NULL) AS {alias}"
            for alias, name in self._names.items()
        ]
        self.train = train.selectExpr(
            "'train' AS split", f"int({quoted(label)}) AS label", *feature_exprs
        )
        self.both = self.train.union(
            exam.selectExpr("'exam' AS split", "int(NULL) AS label", *feature_exprs)
        )

    def with_names(self, result: DataFrame) -> DataFrame:
        """Replace the feature aliases in ``result`` with the original feature names."""
        name_literals = {alias: text(name) for alias, name in self._names.items()}
        feature_columns = (
            column for column in FEATURE_COLUMNS if column in result.columns
        )
        return with_derived_columns(
            result,
            **{column: case_when(column, name_literals) for column in feature_columns},
        )
