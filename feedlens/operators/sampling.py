"""Deterministic fixed-size random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from feedlens.operators.ranking import top_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per group, uniformly and without replacement.

    `id_cols` must uniquely identify a row. Rows are ordered by a seeded hash of these columns, so
    partitioning and retries cannot change the sample, and each task shuffles only its top rows.
    """
    sample_hash = xxhash64(lit(seed), *id_cols)
    return top_per_group(df, keys, [sample_hash, *id_cols], size, rank_as=None)
