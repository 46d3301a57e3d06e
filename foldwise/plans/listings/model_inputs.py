"""Alternative inputs for the interest models: a high-dimensional sparse matrix and a table of selected features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from foldwise.concurrency import run_concurrently
from foldwise.functions.columns import alias_columns
from foldwise.functions.vectors import (
    FEATURES_COL,
    feature_count,
    vector_indices_and_values,
)
from foldwise.learning.matrices import SLOT_NAMES, SparseFeatures
from foldwise.learning.training import TEST
from foldwise.operators.encoders.base import fit_encoders
from foldwise.operators.selection import (
    column_moments,
    score_moments,
    select_percentile,
    vector_moments,
)
from foldwise.plans import job
from foldwise.plans.listings import feature_table, features
from foldwise.plans.listings.columns import (
    ID,
    INTEREST,
    KEYS,
    read_listings,
    with_normalized_addresses,
)
from foldwise.sources.outputs import OutputWriter
from foldwise.sources.tables import create_small_table
from foldwise.storage import store

RAW_NUMERIC_COLUMNS = ("bathrooms", "bedrooms", "latitude", "longitude", "price")
MISSING_VALUE_SENTINEL = -999.0
# Ids and category codes are nominal, and the Box-Cox price is redundant with the price.
SCORING_EXCLUDED_COLUMNS = (ID, "bc_price", *feature_table.CODES)


@job
def listing_sparse_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble numeric features, one-hot encoded managers, buildings and addresses, and term counts into sparse vectors.

    Saves ``rows`` (vectors ready for tree and linear models), ``slots`` (the feature index shared by training
    and test rows) and the fitted encoders, which map new listings to the same slots.
    """
    writer = OutputWriter(spark, "listing_sparse_matrix", output_dir)
    listings = features.with_amenity_terms(
        with_normalized_addresses(read_listings(spark, data_dir))
    )
    encoded = fit_encoders(
        [features.amenity_bag()], listings, writer.path("encoders/terms")
    ).transform(listings)
    row_features = features.row_features()
    features_df = store(
        encoded.select(
            ID,
            INTEREST,
            *KEYS.values(),
            "amenities",
            *RAW_NUMERIC_COLUMNS,
            *alias_columns(row_features)
        )
    )
    assembler = SparseFeatures(
        ID,
        [*RAW_NUMERIC_COLUMNS, *row_features],
        list(KEYS.values()),
        "amenities",
        MISSING_VALUE_SENTINEL,
        named=True,
    )
    fitted = fit_encoders([assembler], features_df, writer.path("encoders/slots"))
    assembled, (slots,) = fitted.transform(features_df), fitted.states
    run_concurrently(
        spark,
        lambda: writer.table("rows", assembled.select(ID, INTEREST, FEATURES_COL)),
        lambda: writer.table("slots", slots.select("slot", "name")),
    )
    indices, values = vector_indices_and_values(FEATURES_COL)
    n_slots = lit(feature_count(assembled)).alias("n_slots")
    return assembled.select(
        ID,
        n_slots,
        indices.alias("slot_indices"),
        SLOT_NAMES,
        values.alias("slot_values"),
    )


@job
def listing_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    percent: int = 53,
) -> DataFrame:
    """Select numeric and term-count features, scoring them against the interest level by ANOVA F and chi-squared.

    Reads the test-phase feature table from ``features_dir``, or builds it if no directory is given. The top
    ``percent`` of features by F-value are marked ``selected`` and written to the ``train`` and ``test`` tables.
    """
    writer = OutputWriter(spark, "listing_feature_selection", output_dir)
    features_dir = features_dir or feature_table.build_features(
        data_dir, writer, [TEST]
    )
    features_df = feature_table.read_features(spark, features_dir, TEST)
    numeric_cols = [
        name
        for name in feature_table.numeric_features(features_df)
        if name not in SCORING_EXCLUDED_COLUMNS
    ]
    vectorizer = feature_table.amenity_counts(
        feature_table.amenity_terms(spark, features_dir)
    )

    train_df = TEST.training(features_df)
    moments = column_moments(train_df, numeric_cols, INTEREST)
    if vectorizer.names:
        vectors = vectorizer.fit(train_df).transform(
            train_df.select(INTEREST, vectorizer.terms, vectorizer.counts)
        )
        slots = create_small_table(
            spark, enumerate(vectorizer.names), "slot int, name string"
        )
        moments = moments.unionByName(
            vector_moments(vectors, FEATURES_COL, INTEREST, slots)
        )
    feature_names = create_small_table(
        spark, zip(numeric_cols + vectorizer.names), "feature string"
    )
    scores = writer.table(
        "scores",
        select_percentile(
            store(score_moments(moments, feature_names)), "f_value", percent
        ),
    )

    selected_names = sorted(row.feature for row in scores.filter("selected").collect())
    selected_cols = [
        name if name in numeric_cols else vectorizer.count_of(name).alias(name)
        for name in selected_names
    ]
    selected_df = features_df.select(ID, INTEREST, *selected_cols)
    run_concurrently(
        spark,
        lambda: writer.table("train", selected_df.filter(isnotnull(INTEREST))),
        lambda: writer.table(
            "test", selected_df.filter(isnull(INTEREST)).drop(INTEREST)
        ),
    )
    return scores
