"""Test the invariants and error bounds of jobs with random or approximate results."""

import re

import numpy as np
import pandas as pd
import pytest
from foldwise.plans.bank.reports import bank_panel_gap_fill
from foldwise.plans.devices.bags import approximate_app_reach, event_location_sample
from foldwise.plans.listings.context import listing_price_box_cox
from foldwise.plans.questions.duplicates import question_mirrored_split
from foldwise.sources.tables import BANK_PRODUCTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    plans_that_scale,
    query,
    read_rows,
)


def assert_rank_within(
    estimate: float, sample: pd.Series, quantile: float, relative_error: float
) -> None:
    assert (sample == estimate).any()
    assert (sample < estimate).sum() <= (quantile + relative_error) * len(sample) + 1
    assert (sample <= estimate).sum() >= (quantile - relative_error) * len(sample) - 1


def test_approximate_app_reach(spark, medium_data):
    exact_counts = query(
        medium_data,
        """SELECT app_id, count(*) AS records, count(DISTINCT device_id) AS devices
        FROM app_events JOIN device_events USING (event_id) GROUP BY ALL""",
    )
    apps = (
        approximate_app_reach(spark, medium_data)
        .toPandas()
        .merge(exact_counts, how="outer")
    )
    error = (apps.n_devices - apps.devices).abs()
    assert (apps.n_records == apps.records).all() and (apps.n_devices >= 1).all()
    assert (error <= np.maximum(0.05 * apps.devices, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * apps.devices, 4)).all()


def test_location_sample_returns_distinct_unmodified_events(spark, odd_data):
    events = {row["event_id"]: row for row in read_rows(odd_data, "device_events")}
    sample = event_location_sample(spark, odd_data, size=100).collect()
    assert sorted(row.draw_no for row in sample) == list(range(1, 101))
    assert len({row.event_id for row in sample}) == 100
    assert all(
        row[name] == events[row.event_id][name]
        for row in sample
        for name in ("device_id", "longitude", "latitude")
    )


def test_original_and_mirrored_pairs_are_in_same_split(spark, odd_data):
    pairs = {
        row["pair_id"]: row
        for row in read_rows(odd_data, "question_pairs")
        if row["is_duplicate"] is not None
    }
    rows = question_mirrored_split(spark, odd_data, duplicate_share=0.2).toPandas()
    assert len(rows) == 2 * len(pairs) and (rows.split == "train").sum() == 2 * (
        9 * len(pairs) // 10
    )
    assert (rows.groupby("pair_id").split.nunique() == 1).all()
    assert np.average(rows.is_duplicate, weights=rows.weight) == pytest.approx(0.2)
    for row in rows.itertuples():
        texts = [pairs[row.pair_id]["question1"], pairs[row.pair_id]["question2"]]
        assert [row.left_text, row.right_text] == (
            texts[::-1] if row.mirrored else texts
        )


def test_box_cox_transforms_prices_with_fitted_power(spark, odd_data):
    prices = listing_price_box_cox(spark, odd_data).toPandas()
    (power,) = prices.fitted_power.unique()
    assert np.allclose(
        prices.bc_price,
        (prices.price.where(prices.price > 0) ** power - 1) / power,
        equal_nan=True,
    )


def test_gap_fill_matches_reference_forward_fill(spark, odd_data):
    histories = {}
    for row in read_rows(odd_data, "bank_snapshots"):
        if str(row["fecha_dato"]) < "2016-06":
            histories.setdefault(row["ncodpers"], {})[row["fecha_dato"]] = row
    actual = {
        (row.ncodpers, row.fecha_dato): row
        for row in bank_panel_gap_fill(spark, odd_data).collect()
    }
    for customer_id, snapshots in histories.items():
        filled_products = []
        join_dates = sorted(
            row["fecha_alta"] for row in snapshots.values() if row["fecha_alta"]
        )
        join_month = (
            join_dates[0].month
            if join_dates
            else actual[customer_id, min(snapshots)].join_month
        )
        for snapshot_date in pd.date_range(
            min(snapshots), max(snapshots), freq=pd.DateOffset(months=1)
        ).date:
            products = [
                product
                for product in BANK_PRODUCTS
                if snapshots.get(snapshot_date, {}).get(product) == 1
            ]
            filled_products = products or filled_products
            assert actual.pop((customer_id, snapshot_date))[2:] == (
                snapshot_date in snapshots,
                len(products),
                filled_products,
                len(filled_products),
                filled_products != products,
                join_month,
            )
    assert not actual
