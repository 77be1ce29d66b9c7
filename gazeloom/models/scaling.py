"""Feature standardisation using the mean and the population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation. A constant feature has standard deviation 0 and scales to 0.

    MLlib's ``StandardScaler`` uses the sample standard deviation instead, and operates on vector columns.
    """

    mean: Mapping[str, float]
    std: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute each feature's mean and standard deviation in a single aggregation."""
        std_sql = "IF(min(value) < max(value), stddev_pop(value), 0) AS std"
        unpivoted = df.unpivot([], list(features), "feature", "value")
        stats = (
            unpivoted.groupBy("feature")
            .agg(avg("value").alias("mean"), expr(std_sql))
            .collect()
        )
        zeros = dict.fromkeys(features, 0.0)
        return cls(
            mean=zeros | {row.feature: row.mean for row in stats},
            std=zeros | {row.feature: row.std for row in stats},
        )

    def scaled_sql(self, feature: str) -> str:
        """Return the SQL expression that standardises a feature."""
        if not self.std[feature]:
            return sql_double(0)
        return f"((`{feature}` - {sql_double(self.mean[feature])}) / {sql_double(self.std[feature])})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Standardise all feature columns."""
        return df.withColumns({name: expr(self.scaled_sql(name)) for name in self.mean})
