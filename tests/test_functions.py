import datetime as dt
import math
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct

from foldwise.functions import dates, numbers, randomness, scores, text
from foldwise.functions.columns import (
    UnmappedPolicy,
    index_to_level,
    level_to_index,
    recode,
)
from tests.support import values


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression with the given values in column ``x``."""

    def evaluate_expression(expression, dtype, *inputs):
        return values(
            table(f"id int, x {dtype}", *enumerate(inputs)).withColumn("y", expression),
            "y",
        )

    return evaluate_expression


def test_recode_applies_policy_or_default_to_unmapped_values(evaluate):
    mapping = {"it's \\ a": "A"}
    inputs = ("string", "it's \\ a", "b", None)
    assert evaluate(recode("x", mapping), *inputs) == ["A", None, None]
    assert evaluate(recode("x", mapping, UnmappedPolicy.KEEP), *inputs) == [
        "A",
        "b",
        None,
    ]
    assert evaluate(recode("x", mapping, "?"), *inputs) == ["A", "?", "?"]
    with pytest.raises(PySparkException, match="No code for value: b"):
        evaluate(recode("x", mapping, UnmappedPolicy.FAIL), *inputs)


def test_levels_with_special_characters_round_trip_through_jvm(evaluate):
    levels = [
        "${spark.app.name}",
        "back\\slash\\",
        "'; --",
        "line\nbreak",
        "\\%",
        "\\u0041",
        "nul\0",
        "",
    ]
    assert evaluate(
        index_to_level(level_to_index("x", levels), levels), "string", *levels, "other"
    ) == [*levels, None]


def test_to_number_parses_only_finite_decimals(evaluate):
    inputs = [
        " 12 ",
        "1.0",
        "-.5e1",
        "NA",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "7d",
        "0x1p3",
        None,
    ]
    assert evaluate(numbers.to_number("x"), "string", *inputs) == [
        12,
        1,
        -5,
        *[None] * 8,
    ]


def test_clip_and_scale(evaluate):
    assert evaluate(numbers.clip("x", 0, 5), "int", -1, 3, 9, None) == [0, 3, 5, None]
    assert evaluate(numbers.replace_below("x", 0, 1), "int", -4, 0, None) == [
        1,
        0,
        None,
    ]
    assert evaluate(
        numbers.clipped_min_max_scale("x", 20, 90, 40, 4), "int", None, 10, 55, 120
    ) == [0.2857, 0, 0.5, 1]
    assert evaluate(
        numbers.clipped_min_max_scale("x", 0, 256, digits=4), "int", 8, 24
    ) == [0.0312, 0.0938]


def test_score_thresholds_are_exclusive_upper_bounds(evaluate):
    assert evaluate(
        numbers.score_by_thresholds("x", [1, 2], [10, 20, 30]),
        "double",
        0.5,
        1.0,
        2.0,
        None,
    ) == [10, 20, 30, 30]


def test_target_transform_is_invertible(evaluate):
    transform = numbers.TargetTransform(0.969, 10, log=True)
    assert evaluate(transform.forward("x"), "double", 100.0) == pytest.approx(
        [math.log(107.9)]
    )
    assert evaluate(
        transform.inverse(transform.forward("x")), "double", 100.0
    ) == pytest.approx([100])


def test_box_cox_is_continuous_at_zero(evaluate):
    assert evaluate(numbers.box_cox("x", 0), "double", math.e, 0.0, -1.0) == [
        1,
        None,
        None,
    ]
    assert evaluate(numbers.box_cox("x", 1e-14), "double", math.e) == pytest.approx([1])


def test_parse_short_date_resolves_two_digit_years(evaluate):
    parsed = evaluate(
        dates.parse_short_date("x", 2000),
        "string",
        "15-Mar-55",
        "29-FEB-00",
        "31-Feb-05",
        "2005/07/14",
    )
    assert parsed == [dt.date(1955, 3, 15), dt.date(2000, 2, 29), None, None]


def test_calendar_parts_at_year_boundary(evaluate):
    parts = [
        "weekday",
        "weekday_name",
        "week",
        "week_key",
        "month_key",
        "weekend",
        "workday",
        "month_third",
        "serial",
    ]
    expression = struct(
        *dates.calendar_parts(dates.parse_timestamp("x"), parts).values()
    )
    (actual,) = evaluate(expression, "string", "2016-01-01 18:00:00")
    assert tuple(actual) == (4, "Friday", 53, 201653, 201601, 0, 1, 1, 42370.75)


def test_epoch_seconds_are_utc_and_null_when_out_of_range(evaluate):
    assert evaluate(dates.from_epoch_seconds("x"), "bigint", 86_399, -1, 2**62) == [
        dt.datetime(1970, 1, 1, 23, 59, 59),
        None,
        None,
    ]


def test_word_counts(evaluate):
    inputs = ("string", "a  b", "", " \t", None)
    assert evaluate(text.word_count("x"), *inputs) == [3, 1, 2, 0]
    assert evaluate(text.word_count("x", blank_is_zero=True), *inputs) == [3, 0, 0, 0]


def test_extract_trailing_code_and_cross_key(evaluate):
    assert evaluate(
        text.extract_trailing_code("x"),
        "string",
        "type 7",
        "a b 7",
        "type 7\n",
        "t 1234567890",
        None,
    ) == [7, 0, 0, 0, 0]
    assert evaluate(text.cross_key(["x", lit(1)]), "string", "a", None) == ["a|1", None]
    assert evaluate(text.cross_key(["x", lit(1)], "NA"), "string", None) == ["NA|1"]


def test_only_whole_tokens_are_expanded(evaluate):
    assert evaluate(
        text.expand_tokens("x", {"st": "street"}), "string", " 1st  st st\t"
    ) == [" 1st  street st\t"]


def test_replacements_are_applied_sequentially(evaluate):
    assert evaluate(
        text.apply_replacements("x", [("a.", "b"), (re.compile("b+"), "c")]),
        "string",
        "a.bax",
    ) == ["cax"]


def test_synonyms_are_counted_once(evaluate):
    counts = text.term_counts(text.merge_synonyms("x", [("gym", "fitness")]))
    assert evaluate(counts, "array<string>", ["fitness", "cat", "gym", "cat"], []) == [
        {"cat": 2, "gym": 1},
        {},
    ]


def test_pad_left_pads_and_truncates_on_the_left(evaluate):
    assert evaluate(text.pad_left("x", 3), "array<int>", [7], [1, 2, 3, 4], None) == [
        [0, 0, 7],
        [2, 3, 4],
        [0, 0, 0],
    ]


def test_random_draws_are_uniform_and_depend_on_seed(spark):
    draws = (
        spark.range(6_000)
        .select(
            randomness.random_choice([1, 2, 3], "id", 0).alias("choice"),
            *[randomness.uniform("id", seed).alias(f"draw_{seed}") for seed in (1, 2)],
        )
        .toPandas()
    )
    assert draws.choice.value_counts().between(1_850, 2_150).all()
    assert draws.draw_1.between(0, 1).all() and abs(draws.draw_1.mean() - 0.5) < 0.02
    assert abs(draws.draw_1.corr(draws.draw_2)) < 0.05


def test_class_predictions_pick_first_class_on_ties_and_propagate_nulls(evaluate):
    inputs = (
        "array<double>",
        [0.4, 0.4, 0.2],
        [0.02, 0.03, 0.95],
        [0.05, 0.05, 0.9],
        [None, 0.0, 0.95],
    )
    assert evaluate(scores.predict_class("x", "abc"), *inputs) == ["a", "c", "c", None]
    assert evaluate(scores.harden_confident_probabilities("x", 0.9), *inputs) == [
        inputs[1],
        [0, 0, 1],
        *inputs[3:],
    ]


def test_means_stay_within_input_range(evaluate):
    assert evaluate(
        scores.geometric_mean(["x", "x", "x"], [0.55692, 0.22308, 0.22]),
        "double",
        5.9e6,
        0.0,
    ) == [5.9e6, None]
    assert evaluate(
        scores.weighted_mean(["x", lit(4.0)], [3, 1]), "double", 0.0, None
    ) == [1, None]


def test_majority_vote_picks_lowest_class_on_ties(evaluate):
    assert evaluate(
        scores.majority_vote(["x", lit(1), lit(1), lit(0)], 2), "int", 0, 1
    ) == [0, 1]


def test_top_k_items_skips_excluded_items(evaluate):
    top_items = scores.top_k_items("x", "abcd", 2, skip=lambda position: position == 3)
    assert evaluate(top_items["item"], "array<double>", [0.1, 0.3, 0.3, 0.9]) == [
        ["b", "c"]
    ]


def test_rank_fusion_sums_weighted_rank_scores(evaluate):
    fused = scores.fuse_rankings(["x", lit(["c", "a", "d"])], [1.2, 0.8], 7)
    assert evaluate(fused, "array<string>", ["a", "b", "c"], []) == [
        ["a", "c", "b", "d"],
        ["c", "a", "d"],
    ]
