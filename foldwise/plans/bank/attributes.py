"""Numeric encoding of customer attributes for the product models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, datediff, isnull, lit, when

from foldwise.functions.columns import flag, recode
from foldwise.functions.numbers import clipped_min_max_scale
from foldwise.operators.cleaning import fill_from_lookup, normalize_missing
from foldwise.plans import job
from foldwise.plans.bank.snapshots import DATE, KEYS, NUMBERS, read_snapshots
from foldwise.storage import store

RAW_COLUMNS = ("fecha_alta", "sexo", "indrel_1mes", "nomprov", *NUMBERS)
ATTRIBUTES = (
    "age_scaled",
    "seniority_scaled",
    "income_scaled",
    "sex_code",
    "relation_code",
    "marriage_index",
    "days_in",
)

# Defaults used to impute missing values.
DEFAULT_AGE = 40.0
DEFAULT_SENIORITY = 0.0
DEFAULT_INCOME = 103_689.0
DEFAULT_JOINING_DATE = "2012-07-01"

SEX_CODES = {"V": 0, "H": 1}
RELATION_CODES = {
    "1": 1,
    "1.0": 1,
    "2": 2,
    "2.0": 2,
    "3": 3,
    "3.0": 3,
    "4": 4,
    "4.0": 4,
    "P": 5,
}

# Typical age at marriage, assumed to be one year lower for incomes at or below the income threshold.
MARRIAGE_AGE_THRESHOLD = 28
INCOME_THRESHOLD = 101_850


def mean_income_by_province(snapshots: DataFrame) -> DataFrame:
    """Compute the mean non-null income per province, after deduplicating rows."""
    incomes = normalize_missing(
        snapshots.select(*KEYS, "nomprov", "renta"), {"renta": "double"}
    ).distinct()
    return store(incomes.groupBy("nomprov").agg(avg("renta").alias("renta")))


def _recode_with_default(column: str, codes: dict[str, int], missing: int) -> Column:
    return when(isnull(column), missing).otherwise(recode(column, codes))


def with_attributes(df: DataFrame, province_incomes: DataFrame) -> DataFrame:
    """Clean the ``RAW_COLUMNS`` of ``df``, impute missing values and add the ``ATTRIBUTES`` columns."""
    cleaned = normalize_missing(df, NUMBERS).fillna(
        {"age": DEFAULT_AGE, "antiguedad": DEFAULT_SENIORITY}
    )
    marriage_age = (
        MARRIAGE_AGE_THRESHOLD
        - 2 * flag(col("sexo") == "V")
        - flag(col("renta") <= INCOME_THRESHOLD)
    )
    return fill_from_lookup(
        cleaned, "renta", province_incomes, "nomprov", DEFAULT_INCOME
    ).withColumns(
        {
            "age_scaled": clipped_min_max_scale("age", 20, 90, digits=4),
            "seniority_scaled": clipped_min_max_scale("antiguedad", 0, 256, digits=4),
            "income_scaled": clipped_min_max_scale("renta", 0, 1_500_000),
            "sex_code": _recode_with_default("sexo", SEX_CODES, missing=2),
            "relation_code": _recode_with_default(
                "indrel_1mes", RELATION_CODES, missing=0
            ),
            "marriage_index": flag(col("age") > marriage_age),
            "days_in": datediff(
                DATE, coalesce("fecha_alta", lit(DEFAULT_JOINING_DATE).cast("date"))
            ),
        }
    )


@job
def bank_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's monthly attributes as category codes, imputed and scaled numbers, and a life-stage flag."""
    snapshots = read_snapshots(spark, data_dir)
    raw_attributes = snapshots.select(*KEYS, *RAW_COLUMNS).distinct()
    return with_attributes(raw_attributes, mean_income_by_province(snapshots)).select(
        *KEYS, *ATTRIBUTES
    )
