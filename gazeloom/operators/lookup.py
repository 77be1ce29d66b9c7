"""A many-to-one join that handles heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from gazeloom.runtime import checkpoint, get_group_limit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one narrow row per key, using an inner, left, semi or anti join.

    A lookup table within the group limit is broadcast. Otherwise only its rows for the hottest keys
    are broadcast, and the rest use a regular shuffle join. Adaptive query execution is not enough
    here: it does not split a skewed join when one side has just been aggregated by the same keys.
    The lookup table is checkpointed first, unless ``is_stored`` marks it as already materialized.
    """
    keys = list(keys)
    limit = get_group_limit(df.sparkSession)
    lookup_df = lookup_df if is_stored else checkpoint(lookup_df)
    if lookup_df.count() <= limit:
        return df.join(broadcast(lookup_df), keys, how)

    skewed_key_counts = df.groupBy(keys).count().where(col("count") > limit)
    top_keys = checkpoint(
        skewed_key_counts.orderBy(desc("count")).limit(limit).select(keys)
    )
    if top_keys.isEmpty():
        return df.join(lookup_df, keys, how)
    hot_keys = broadcast(top_keys)
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, keys, "left_semi"))
    hot_joined_df = df.join(hot_keys, keys, "left_semi").join(hot_lookup_df, keys, how)
    return hot_joined_df.unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup_df, keys, how)
    )
