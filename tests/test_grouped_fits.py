"""Test that a training pass reads exactly the rows of the groups being fitted."""

import numpy as np

from foldwise.learning.fits import FitSpec
from foldwise.learning.logistic import Logistic
from foldwise.learning.rows import TrainingRows


def test_training_pass_skips_unused_groups(spark):
    columns = (
        "id AS row_id",
        "int(id % 4) AS group_no",
        "sin(id) AS a",
        "int(id % 3 = 0) AS label",
    )
    training = TrainingRows(spark.range(400).selectExpr(*columns))

    def count_rows(*groups: int | None) -> float:
        fits = [FitSpec("x", Logistic(), ("a",), group=group) for group in groups]
        return training.total(
            fits, [None], lambda _, block: np.array([len(block["a"])])
        )[0][0]

    assert [count_rows(1), count_rows(0, 3), count_rows(1, None), count_rows(9)] == [
        100,
        200,
        400,
        0,
    ]
