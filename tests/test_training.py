"""Training tests. Trained models have no fixed expected output, so these use holdout data and round-trip checks."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.payments import PAYMENT_SCHEMA, make_payment
from tests.support import assert_same_rows, make_df, rows
from txnrisk.models.encoder import Encoder
from txnrisk.operators.features import build_feature_table
from txnrisk.plans.scoring import explain_bundle
from txnrisk.queries.inputs import materialize_features


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return materialize_features(spark, data_dir)


def test_encoder_groups_infrequent_categories_and_ignores_unseen(spark):
    def make_features_df(states):
        return build_feature_table(
            make_df(
                spark,
                [
                    make_payment(i, customer_state=state, amount=i + 1.0)
                    for i, state in enumerate(states)
                ],
                PAYMENT_SCHEMA,
            )
        )

    encoder = Encoder.from_record(
        Encoder.fit(
            make_features_df(["IL", "IL", None, "NA", "TX", "it's"])
        ).to_record()
    )
    label, value = encoder.indicator("customer_state")
    encoded_df = make_features_df(["IL", None, "it's", "il"]).select(
        label.alias("label"), value.alias("value"), *encoder.numeric_columns()
    )
    scaled_indicator = 1 / math.sqrt(2 / 9)
    expected = [
        {
            "label": name,
            "value": scaled_indicator if name else 0.0,
            "amount": amount / np.std(np.arange(6.0)),
            "hour_cos": 1.0,
        }
        for amount, name in enumerate(["IL", "NA", "infrequent", None], 1)
    ]
    assert_same_rows(encoded_df, expected)
