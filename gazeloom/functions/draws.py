"""Hash-based pseudo-random values that are deterministic across retries and repartitioning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from gazeloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)


def uniform(seed: int, *key_cols: str | Column) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(1 << 53)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64 to generate pseudo-random values inside tasks."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
