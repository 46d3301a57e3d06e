"""Deterministic pseudorandom values derived only from a seed and a row's ID.

``rand()`` depends on partitioning, so a task retry or a table rewrite could change its values.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from foldwise.functions.columns import Names, as_names, index_to_level

Seed = int | str


def shuffle_key(id_cols: Names, seed: Seed) -> Column:
    """Return a 64-bit hash to use as a sort key for ordering rows pseudorandomly."""
    return xxhash64(lit(str(seed)), *as_names(id_cols))


def uniform(id_cols: Names, seed: Seed) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(shuffle_key(id_cols, seed), 11) / float(2**53)


def random_choice(choices: Sequence[Any], id_cols: Names, seed: Seed) -> Column:
    return index_to_level(pmod(shuffle_key(id_cols, seed), lit(len(choices))), choices)
