"""Small cases with hand-computed expected results, for operators otherwise tested only against reference SQL."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import col, isnull

from foldwise.functions import dates, text
from foldwise.operators import children, joins, profiling
from foldwise.operators.bags import build_feature_bags, to_feature_rows
from foldwise.operators.encoders.groups import GroupRatio
from foldwise.operators.timeseries import with_group_counts
from foldwise.plans.submissions.files import read_distinct_submissions
from foldwise.plans.submissions.scoring import submission_correlation
from tests.support import get_physical_plan, values, write_rows


@pytest.fixture(scope="module")
def sales(table):
    return table(
        "id int, shop string, amount double, label string",
        (1, "a", 10.0, "x"),
        (2, "a", 20.0, "y"),
        (3, "a", 60.0, "y"),
        (4, "b", None, "x"),
        (5, "b", 8.0, None),
        (6, "c", 0.0, None),
        (7, None, 5.0, "x"),
    )


def test_cardinality_and_value_counts(sales):
    assert values(profiling.cardinality_report(sales.drop("id", "amount"))) == [
        ("label", "string", 2, 2),
        ("shop", "string", 3, 1),
    ]
    assert values(
        profiling.value_counts(sales, ["label"]),
        "level",
        "n",
        "share",
        "n_levels",
        order="level",
    ) == [
        (None, 2, 2 / 7, 3),
        ("x", 3, 3 / 7, 3),
        ("y", 2, 2 / 7, 3),
    ]


def test_group_summaries_shares_and_sizes(sales):
    assert values(profiling.group_summary(sales, "shop", "amount", "label"))[1:] == [
        ("a", 3, 3, 90, 30, 20, "y"),
        ("b", 2, 1, 8, 8, 8, "x"),
        ("c", 1, 1, 0, 0, 0, None),
    ]
    shares_df = profiling.class_shares(sales.filter("shop = 'a'"), "shop", "label")
    assert values(shares_df, order="label") == [
        ("a", "x", 1, 3, 1 / 3),
        ("a", "y", 2, 3, 2 / 3),
    ]
    assert values(profiling.group_sizes(sales, "shop")) == [(1, 2), (2, 1), (3, 1)]


def test_ratios_and_counts_per_group(sales):
    ratios_df = GroupRatio("amount", "shop", "ratio").fit(sales).transform(sales)
    assert values(ratios_df, "ratio") == [1 / 3, 2 / 3, 2, None, 1, None, None]
    assert values(with_group_counts(sales, {"n": "shop"}), "n") == [3, 3, 3, 2, 2, 1, 0]


def test_key_overlap(sales):
    overlap_df = profiling.count_key_overlap(
        sales.dropna(subset="shop"), "shop", isnull("label")
    )
    assert dict(values(overlap_df)) == {
        "train": 2,
        "test": 2,
        "both": 1,
        "train_only": 1,
        "test_only": 1,
    }


def test_rare_levels_are_bucketed_by_label(sales):
    report_df = children.level_report(sales, {"shops": "shop"}, "label")
    assert values(report_df.drop("family")) == [
        ("a", 3, 1, "y"),
        ("b", 2, 0.5, "x"),
        ("c", 1, 0, None),
    ]
    assert values(
        children.bucket_rare_levels(report_df, {"shops": 1}).drop("family")
    ) == [("a", "a"), ("b", "others_x")]


def test_last_grid_cell_includes_upper_bound(table):
    points_df = table(
        "x double, y double",
        (0.0, 0.0),
        (0.5, 1.0),
        (1.0, 0.5),
        (1.1, 0.0),
        (None, 0.0),
    )
    grid_df = profiling.grid_density(
        points_df, profiling.GridAxis("x", 0, 1, 2), profiling.GridAxis("y", 0, 1, 2)
    )
    assert values(grid_df) == [(0, 0, 1, 0), (1, 1, 2, pytest.approx(math.log10(2)))]


def test_drift_uses_only_training_dates(table):
    rows_per_day = {1: (1, 2), 2: (2, 1), 3: (3, 0), 4: (0, 9)}
    rows = [
        ("all", day, i < n_train)
        for day, (n_train, n_test) in rows_per_day.items()
        for i in range(n_train + n_test)
    ]
    drift_df = profiling.split_drift(
        table("site string, day int, known boolean", *rows), "site", "day", col("known")
    )
    overall_df = drift_df.filter("segment = 'all'")
    assert values(overall_df, "n_dates", "n_train", "n_test", "correlation") == [
        (3, 6, 3, pytest.approx(-1))
    ]


def test_item_counts_roll_up_across_joins(table):
    records_df = table("event int, app string", (1, "p"), (1, "q"), (2, "p"), (9, "p"))
    app_counts_df = joins.count_entity_items(
        records_df,
        table("event int, device int", (1, 7), (2, 7)),
        "event",
        "device",
        "app",
    )
    assert values(app_counts_df, order="app") == [(7, "p", 2), (7, "q", 1)]
    catalogue_df = table(
        "app string, kind string", ("p", "game"), ("p", "game"), ("q", "game")
    )
    assert values(
        joins.roll_up_items(app_counts_df, catalogue_df, "device", "app", "kind")
    ) == [(7, "game", 2, 3)]


def test_each_distinct_feature_has_unique_index(table):
    attributes = {
        "app": table("device int, value bigint", (1, 9), (1, 10), (1, 9), (2, -3)),
        "brand": table("device int, value string", (1, "9"), (2, None)),
    }
    assert values(to_feature_rows(attributes)) == [
        "app:-3",
        "app:10",
        "app:9",
        "app:9",
        "brand:9",
    ]
    bags = build_feature_bags(table("device int", 1, 2, 3), attributes)
    assert bags.width == 4
    assert values(bags.with_names()) == [
        (1, ["app:10", "app:9", "brand:9"], [1, 2, 3]),
        (2, ["app:-3"], [0]),
        (3, [], []),
    ]
    assert (
        get_physical_plan(bags.with_names()).count("ObjectHashAggregate")
        == get_physical_plan(bags.rows).count("collect_set")
        == 2
    )


def test_text_and_time_helpers(table):
    df = table(
        "name string, tags array<string>, start timestamp_ntz, end timestamp_ntz",
        (
            "\t West ST\n",
            [" Roof Deck", None, "No\xa0Fee"],
            dt.datetime(2020, 1, 1, 12),
            dt.datetime(2020, 1, 4, 11),
        ),
    )
    flags = text.keyword_flags(
        text.normalize_text("name"), ["west", "east"], "other"
    ).values()
    days = dates.whole_days_between("start", "end")
    actual = df.select(
        text.normalize_text("name"), text.normalize_tags("tags"), days, *flags
    ).first()
    assert tuple(actual) == ("west st", ["roof_deck", "nofee"], 2, 1, 0, 0)


def test_submission_correlation_handles_many_files(spark, tmp_path):
    rows = [
        {
            "file_name": f"price_{file_id:03}",
            "deal_id": deal_id,
            "price_doc": float((-1) ** file_id * deal_id),
        }
        for file_id in range(205)
        for deal_id in (1, 2, 2)
    ]
    rows += [
        {"file_name": "price_lonely", "deal_id": 9, "price_doc": 1.0},
        {"file_name": "price_000"},
    ]
    data_dir = write_rows(
        tmp_path,
        "submissions",
        rows + [{"file_name": f"products_{n}"} for n in range(205)],
    )
    stats_by_pair = {
        row[:2]: row[2:4] for row in submission_correlation(spark, data_dir).collect()
    }
    assert len(stats_by_pair) == 206 * 205 // 2 and stats_by_pair[
        "price_000", "price_lonely"
    ] == (0, None)
    assert stats_by_pair["price_000", "price_001"] == (2, pytest.approx(-1))
    assert (
        read_distinct_submissions(
            spark, data_dir, "price_000", "deal_id", ["price_doc"]
        ).count()
        == 2
    )
