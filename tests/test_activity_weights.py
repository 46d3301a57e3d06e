"""Test that activities with identical features and label are aggregated into one weighted training row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from foldwise.learning.learners import Logistic
from foldwise.learning.matrices import WEIGHT_COL
from foldwise.plans.devices.activities import activity_outcome_model


def test_duplicate_activities_are_aggregated_and_weighted_by_count(
    spark, tmp_path, monkeypatch
):
    device_exprs = [
        "'brand' phone_brand",
        "'model 7' device_model",
        "'F23-' demo_group",
    ]
    event_time_expr = "TIMESTAMP_NTZ '2016-05-02 12:00:00' event_time"
    is_active_expr = "IF(id < 120, id % 4 = 0, NULL) is_active"
    tables = {
        "devices": spark.range(5).selectExpr(
            "id device_id", "id line_no", *device_exprs
        ),
        "device_events": spark.range(130).selectExpr(
            "id event_id", "id % 5 device_id", event_time_expr
        ),
        "app_events": spark.range(130).selectExpr(
            "id event_id", "7L app_id", is_active_expr
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    training_stats = []
    original_train = Logistic.train

    def spy_train(learner, train_df):
        training_stats.append(
            tuple(train_df.agg(count("*"), F.sum(WEIGHT_COL)).first())
        )
        return original_train(learner, train_df)

    monkeypatch.setattr(Logistic, "train", spy_train)
    predictions = activity_outcome_model(spark, str(tmp_path)).collect()
    assert sorted(training_stats) == [(2, 96), (4, 120)]
    assert [row.outcome for row in predictions] == pytest.approx(
        [0.25] * (24 + 10), abs=1e-4
    )
