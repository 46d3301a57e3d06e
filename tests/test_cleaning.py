import pytest
from pyspark.sql.functions import col, lit

from foldwise.operators import cleaning, profiling
from foldwise.operators.checks import (
    DataCheckError,
    collect_distinct_values,
    require_same_columns,
    require_unique,
)
from foldwise.operators.cleaning import CleaningRule
from tests.support import values

PATCH_SCHEMA = "id int, column_name string, constant double, source_column string"


def test_missing_value_markers_are_normalized_to_null(table):
    df = table(
        "id int, name string, count string, ratio double, flag boolean",
        (1, " NA ", " 1.0", float("nan"), True),
        (2, " x ", "1e30", float("-inf"), None),
    )
    cleaned_df = cleaning.normalize_missing(df, {"count": "int", "flag": "int"})
    assert values(cleaned_df) == [(1, None, 1, None, 1), (2, "x", None, None, None)]


def test_rules_are_applied_sequentially(table):
    rules = [
        CleaningRule("life", "life > total"),
        CleaningRule("kitchen", col("kitchen") >= col("life")),
        CleaningRule("total", "true", 41),
    ]
    assert values(
        cleaning.apply_rules(
            table("total int, life int, kitchen int", (40, 50, 60)), rules
        )
    ) == [(41, None, 60)]


def test_patches_copy_original_values_and_can_set_null(table):
    df = table("id int, a int, b double", (1, 1, 2.0), (2, 3, 4.0), (3, 5, 6.0))
    patches = table(
        PATCH_SCHEMA,
        (1, "a", None, "b"),
        (1, "b", None, "a"),
        (2, "a", 9.0, None),
        (2, "b", None, None),
        (7, "a", 0.0, None),
    )
    assert values(cleaning.patch_cells(df, "id", patches)) == [
        (1, 2, 1, 2),
        (2, 9, None, 2),
        (3, 5, 6, 0),
    ]


@pytest.mark.parametrize(
    "patches",
    [
        [(1, "a", 1.0, None), (1, "a", 2.0, None)],
        [(1, "typo", 1.0, None)],
        [(1, "id", 1.0, None)],
    ],
)
def test_rejects_conflicting_patches_and_invalid_target_columns(table, patches):
    with pytest.raises(DataCheckError):
        cleaning.patch_cells(
            table("id int, a int", (1, 1)), "id", table(PATCH_SCHEMA, *patches)
        )


def test_fills_nulls_from_lookup_or_random_choice(table):
    df = table(
        "id int, area string, income int", (1, "a", None), (2, "b", None), (3, "a", 5)
    )
    assert values(
        cleaning.fill_from_lookup(
            df, "income", table("area string, income int", ("a", 9)), "area", 7
        ),
        "income",
    ) == [9, 7, 5]
    imputed = values(cleaning.fill_random(df, "income", [1, 2], "id"), "income")
    assert set(imputed[:2]) <= {1, 2} and imputed[2] == 5


def test_deduplicate_keeps_whole_rows_even_with_nulls(table):
    df = table(
        "key int, line int, value string", (1, 2, "late"), (1, 1, None), (2, 3, "only")
    )
    assert values(cleaning.deduplicate(df, "key", "line")) == [
        (1, 1, None),
        (2, 3, "only"),
    ]
    assert values(cleaning.deduplicate(df, "key", "line", keep="last"), "value") == [
        "late",
        "only",
    ]


def test_data_checks_raise_descriptive_errors(table):
    df = table("id int, x int", (1, 1), (1, 2))
    with pytest.raises(DataCheckError, match="not unique"):
        require_unique(df, "id")
    with pytest.raises(DataCheckError, match="more than 1"):
        collect_distinct_values(df, "x", 1)
    with pytest.raises(DataCheckError, match=r"\['x'\]"):
        require_same_columns(df, df.withColumn("x", lit("text")))
    require_same_columns(df, df.drop("x"), ignore=["x"])


def test_profiles_include_all_null_columns(table):
    df = table("gap double, single double", (None, 1.0), (None, None))
    assert values(profiling.missing_report(df)) == [("gap", 2, 1.0), ("single", 1, 0.5)]
    assert values(profiling.describe(df, df.columns)) == [
        ("gap", 0, 2, 1.0, 0, *[None] * 7),
        ("single", 1, 1, 0.5, 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    approx_stats_df = profiling.describe_approximately(df, df.columns, {"median": 0.5})
    assert values(approx_stats_df) == [("gap", 0, 2, 0, None), ("single", 1, 1, 1, 1.0)]


def test_histogram_edges_are_exact(table):
    # As doubles, 0.3 lies just below three tenths and 0.1 just above one tenth.
    assert values(
        profiling.histogram(table("x double", 0.0, 0.1, 0.3, 1.0), "x", 10), "n"
    ) == [1, 1, 1, *[0] * 6, 1]
    assert values(profiling.histogram(table("x int", 4, 4), "x", 3), "n") == [0, 0, 2]
    assert profiling.histogram(table("x int", None), "x", 3).count() == 0
