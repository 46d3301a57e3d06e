"""Quality thresholds for a job from each model family, run with default settings on enough rows to be meaningful."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import get_named_sql
from foldwise.plans.devices import demographics
from foldwise.plans.outlets.models import outlet_sales_models
from tests.support import query, root_mean_square

pytestmark = pytest.mark.full_size

LISTING_LABELS_SQL = "SELECT listing_id, created, interest_level AS label FROM listings WHERE label NOT NULL"
DEAL_LABELS_SQL = "SELECT deal_id, ln(1 + price_doc) AS label FROM flat_deals"
LOAN_LABELS_SQL = "SELECT loan_id, loan_status AS label FROM loan_applications"
MAY_HOLDINGS_SQL = f"""SELECT ncodpers, held, coalesce(lag(held) OVER (PARTITION BY ncodpers ORDER BY fecha_dato), []) owned
    FROM ({get_named_sql('holdings')}) QUALIFY fecha_dato = '2016-05-28'"""


@pytest.fixture(scope="module")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def holdout(spark, data_dir):
    """Run a job and join its holdout rows to the ground-truth ``label`` from a SQL query."""

    def run_job(job, labels_sql: str, **options) -> pd.DataFrame:
        rows = (
            job(spark, data_dir, **options)
            .where("split = 'holdout'")
            .toPandas()
            .merge(query(data_dir, labels_sql))
        )
        assert len(rows) >= 1000
        return rows

    return run_job


def test_outlet_sales(holdout, record_property):
    labels_sql = "SELECT item_identifier, outlet_identifier, item_outlet_sales AS label FROM outlet_products"
    rows = holdout(outlet_sales_models, labels_sql)
    errors = [
        root_mean_square(rows[name] - rows.label)
        for name in ("linear", "ridge", "tree", "forest")
    ]
    record_property(
        "error_ratios",
        ratios := np.divide(errors, root_mean_square(rows.baseline - rows.label)),
    )
    assert ratios.max() <= 0.75


def log_loss_ratio(rows: pd.DataFrame, train_labels: pd.Series) -> float:
    """Return the log loss of the per-class probability columns relative to the class priors of ``train_labels``."""
    true_class_probs = [row[row.label] for _, row in rows.iterrows()]
    return (
        np.log(true_class_probs).mean()
        / np.log(rows.label.map(train_labels.value_counts(normalize=True))).mean()
    )


def test_device_coefficients(spark, data_dir, record_property):
    phones = query(data_dir, get_named_sql("phones")).dropna(subset="demo_group")
    held_out, train = (
        phones.demo_group[(phones.device_id % 5 == 0) == is_holdout]
        for is_holdout in (True, False)
    )
    prior_loss = -np.log(held_out.map(train.value_counts(normalize=True))).mean()
    losses = (
        demographics.device_group_coefficients(spark, data_dir)
        .select("family", "holdout_log_loss")
        .distinct()
    )
    record_property(
        "loss_ratios",
        ratios := {family: loss / prior_loss for family, loss in losses.collect()},
    )
    assert len(ratios) == 2 and max(ratios.values()) <= 0.88


@pytest.mark.parametrize(
    "job", [demographics.device_group_logistic, demographics.device_group_network]
)
def test_device_groups(holdout, record_property, job):
    rows = holdout(
        job, f"SELECT device_id, demo_group AS label FROM ({get_named_sql('phones')})"
    )
    predicted = rows.loc[rows.groupby("device_id").probability.idxmax()]
    lift = (
        predicted.demo_group == predicted.label
    ).mean() / predicted.label.value_counts(normalize=True).max()
    record_property("lift", lift)
    assert lift >= 1.4
