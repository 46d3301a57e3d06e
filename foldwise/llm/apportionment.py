"""Proportional allocation: capped fractional shares, and integer seats by the Sainte-Lague method."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from foldwise.operators.joins import join_lookup
from foldwise.operators.ordering import with_row_number
from foldwise.storage import store


def allocate_with_caps(
    df: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Allocate ``total`` across rows in proportion to ``weight``, redistributing any excess over a row's ``cap``.

    If the caps sum to less than the total, every row with a positive weight gets its cap.
    """
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        num_capped, capped_total, uncapped_weight = df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap.cast("double"), weight * scale)
        scale = max(scale, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def sainte_lague(votes_df: DataFrame) -> DataFrame:
    """Add ``seats`` to rows of ``house, house_size, party, votes``. Values must be non-null and votes positive.

    Each house's seats go to the highest quotients ``votes / (2k - 1)``, with ties broken by ascending ``party``.
    Rounding changes a party's share by at most half a seat, so shrinking the house by half the number of parties
    gives a lower bound on its seats, and growing it by as much gives an upper bound. Only the quotients between
    the bounds are ranked, which is about one per party regardless of house size.
    """
    votes_df = store(votes_df)
    totals = votes_df.groupBy("house").agg(
        F.sum("votes").alias("all_votes"), (count("*") / 2 + 1).alias("margin")
    )

    def rounded_share(house_size: Column) -> Column:
        return greatest(
            floor(col("votes") / col("all_votes") * house_size + 0.5), lit(0)
        )

    bounds = {
        "certain": rounded_share(col("house_size") - col("margin")),
        "possible": rounded_share(col("house_size") + col("margin")),
    }
    # A party's first row represents all its guaranteed seats. Its quotient is null, so it sorts last.
    candidates = (
        join_lookup(votes_df, totals, "house")
        .withColumns(bounds)
        .withColumn("seat", explode(sequence("certain", "possible")))
        .withColumn(
            "quotient",
            when(col("seat") > col("certain"), col("votes") / (2 * col("seat") - 1)),
        )
    )
    ranked = with_row_number(
        candidates, ["house", desc_nulls_last("quotient"), "party"], "place"
    )
    min_seats = when(isnull("quotient"), col("certain"))
    cutoffs = ranked.groupBy("house").agg(
        (F.min("place") + F.max("house_size") - F.sum(min_seats)).alias("cutoff")
    )
    seats_won = coalesce(min_seats, (col("place") < col("cutoff")).cast("long"))
    return (
        join_lookup(ranked, cutoffs, "house")
        .groupBy(*votes_df.columns)
        .agg(F.sum(seats_won).alias("seats"))
    )
