"""Test that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from gazeloom.plans import movements, samples
from gazeloom.plans.movements_sql import FIXATION_EPISODES
from gazeloom.plans.samples_sql import COHORT, HAS_RECORDING_KEY, PUPIL_DELTAS
from tests.compare import sql_to_pandas

DURATIONS_SQL = f"SELECT participant, duration AS value FROM ({FIXATION_EPISODES})"
PUPIL_CHANGES_SQL = f"""
    SELECT {COHORT} AS cohort, unnest(['right', 'left']) AS eye, unnest([diff_right, diff_left]) AS value
    FROM ({PUPIL_DELTAS})"""


@pytest.fixture(params=["study", "messy_study"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql", "rank_error"),
    [
        (movements.approx_fixation_quantiles, DURATIONS_SQL, 0.01),
        (samples.approx_pupil_change_quantiles, PUPIL_CHANGES_SQL, 0.001),
    ],
    ids=["durations", "changes"],
)
def test_approx_percentiles_are_within_rank_error(
    spark, data_dir, query, sql, rank_error
):
    exact = sql_to_pandas(sql, data_dir).dropna()
    group_columns = [name for name in exact.columns if name != "value"]
    values_by_group = {
        key: group.value.to_numpy() for key, group in exact.groupby(group_columns)
    }
    estimated = query(spark, data_dir).toPandas().sort_values("pct")
    assert len(estimated) == 5 * len(values_by_group)
    for key, group in estimated.groupby(group_columns):
        values = values_by_group[key]
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            assert row.n_values == len(values)
            assert row.estimate in values
            assert (
                np.sum(values < row.estimate)
                <= (row.pct / 100 + rank_error) * len(values) + 1
            )
            assert (
                np.sum(values <= row.estimate)
                >= (row.pct / 100 - rank_error) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT {COHORT} AS cohort, strftime(exported_at, '%Y-%m-01') AS month, participant, recording
        FROM gaze_samples WHERE {HAS_RECORDING_KEY}"""
    exact = sql_to_pandas(sql, data_dir)
    estimated = samples.approx_study_reach(spark, data_dir).collect()
    assert len(estimated) == exact.groupby(["cohort", "month"]).ngroups
    for row in estimated:
        cumulative = exact[
            (exact.cohort == row.cohort) & (exact.month <= str(row.export_month))
        ]
        monthly = cumulative[cumulative.month == str(row.export_month)]
        exact_counts = [
            monthly.participant.nunique(),
            len(monthly.drop_duplicates()),
            cumulative.participant.nunique(),
        ]
        assert row.n_samples == len(monthly)
        approx_counts = [row.n_participants, row.n_recordings, row.participants_to_date]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
