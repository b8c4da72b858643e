"""A pretrained network encodes rows in batches, and each embedding depends only on its own row."""

import numpy as np
import pandas as pd
from pyspark.sql import Row

from foldwise.functions.features import FINAL_INPUTS
from foldwise.learning.pretrained import fit_encoder


def test_encoding_is_vectorised_and_independent_of_batch_contents(spark, out):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(301, len(FINAL_INPUTS))), columns=FINAL_INPUTS)
    shapes = {
        "weights_1": (5, len(FINAL_INPUTS)),
        "biases_1": 5,
        "weights_2": (3, 5),
        "biases_2": 3,
    }
    params = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    checkpoint = Row(
        input_set="engineered",
        **{name: values.ravel().tolist() for name, values in params.items()}
    )
    df = spark.createDataFrame(pdf.assign(row_id=range(301), label=1))
    encoder, head = fit_encoder(df, checkpoint)

    encoded_df = encoder.transform(df)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan and plan.count("ArrowEvalPython") == 1
    embeddings = (
        encoded_df.toPandas().sort_values("row_id")[list(head.inputs)].to_numpy()
    )
    standardised = ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()
    hidden = np.tanh(standardised @ params["weights_1"].T + params["biases_1"])
    np.testing.assert_allclose(
        embeddings,
        np.tanh(hidden @ params["weights_2"].T + params["biases_2"]),
        atol=1e-12,
    )

    encoder.save(out)
    single_embedding = (
        type(encoder)
        .load(out)
        .transform(df.where("row_id = 7"))
        .select(*head.inputs)
        .first()
    )
    assert list(single_embedding) == embeddings[7].tolist()
