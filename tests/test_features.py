"""Test the per-recording and literal feature variants against hand-computed values for twelve synthetic samples."""

import pytest

from gazeloom.features import recordings
from gazeloom.features.events import sequence_features
from gazeloom.features.scores import PositionalPairing, CountMismatchError
from gazeloom.names import FEATURES, SCORES

SAMPLES = [
    ("p1_letter.csv", 1, "P1", "R1", "Fixation", 150.0, "3,00", "3,50"),
    ("p1_letter.csv", 2, "P1", "R1", "Fixation", 150.0, "3,25", "3,00"),
    ("p1_letter.csv", 3, "P1", "R1", "Saccade", 30.0, None, "3,10"),
    ("p1_letter.csv", 4, "P1", "R1", "Fixation", 900.0, "0,00", "3,25"),
    ("p1_letter.csv", 5, "P1", "R1", "Unclassified", 200.0, "3,50", "3,25"),
    ("p1_letter.csv", 6, "P1", "R1", "Saccade", 40.0, "4,25", "4,25"),
    ("p1_letter.csv", 7, "P1", "R1", "Fixation", 400.0, "4,00", "4,00"),
    ("p2.csv", 1, "P2", "R1", "Saccade", 20.0, "5,00", "5,00"),
    ("p2.csv", 2, "P2", "R1", "Fixation", 151.0, "5,50", "4,00"),
    ("p2.csv", 3, "P2", "R1", "Saccade", 950.0, "5,25", "4,50"),
    ("p2.csv", 4, "P2", "R2", "EyesNotFound", 60.0, None, None),
    ("p2.csv", 5, "P2", "R3", "Fixation", 899.0, "2,00", "2,00"),
]
SCHEMA = (
    "file_name string, row_in_file bigint, participant string, recording string,"
    " movement_type string, duration double, pupil_right string, pupil_left string"
)
RECORDINGS = [("P1", "R1"), ("P2", "R1"), ("P2", "R2"), ("P2", "R3")]
# Maps each feature to its values for the four recordings: (per-recording variant, literal variant).
EXPECTED = {
    "mean_diff_right": ([0.3125, 0.25, None, 0], [0.3125, 0.583333, None, 3.25]),
    "mean_diff_left": ([0.333333, 0.5, None, 0], [0.333333, 0.833333, None, 2.5]),
    "max_diff_right": ([0.75, 0.5, None, 0], [0.75, 1, None, 3.25]),
    "max_diff_left": ([1, 1, None, 0], [1, 1, None, 2.5]),
    "std_diff_right": ([0.314576, 0.25, None, None], [0.314576, 0.381881, None, None]),
    "std_diff_left": ([0.376386, 0.5, None, None], [0.376386, 0.288675, None, None]),
    "mean_duration": ([483.333333, 151, None, 899], [115, 485, None, 899]),
    "mean_short": ([0.333333, 0, None, 0], [0.5, 0.5, None, 0]),
    "mean_medium": ([0.333333, 1, None, 1], [0.5, 0, None, 1]),
    "mean_long": ([0.333333, 0, None, 0], [0, 0.5, None, 0]),
    "std_duration": (
        [381.881308, None, None, None],
        [120.208153, 657.609307, None, None],
    ),
    "std_short": ([0.57735, None, None, None], [0.707107, 0.707107, None, None]),
    "std_medium": ([0.57735, None, None, None], [0.707107, 0, None, None]),
    "std_long": ([0.57735, None, None, None], [0, 0.707107, None, None]),
    "saccade_count": ([1, 1, 0, 0], [1, 1, 0, 0]),
}


@pytest.mark.parametrize("limit", [1_000, 3, 1])
def test_both_feature_variants_match_expected_values(spark, limit_groups, limit):
    limit_groups(limit)
    samples = spark.createDataFrame(SAMPLES[::-1], SCHEMA)
    for variant, features in enumerate(
        [recordings.features(samples), recordings.literal_features(samples)]
    ):
        rows = sorted(features.collect())
        assert [row[:2] for row in rows] == RECORDINGS
        for name in FEATURES:
            assert [row[name] for row in rows] == pytest.approx(
                EXPECTED[name][variant], abs=1e-6
            ), name


def test_sequence_features_preserve_order_for_skewed_key(spark, limit_groups):
    limit_groups(100)
    events = spark.range(3_000).selectExpr(
        "1 AS user", "id", "double(id) AS value", "'view' AS type"
    )
    actual = sequence_features(
        events, ["user"], ["id"], "value", "type", run_of="view", followed_by="click"
    ).first()
    assert (actual.n_events, actual.max_change, actual.n_view_runs) == (3_000, 1.0, 1)


def test_pairing_rejects_count_mismatch_and_reports_both_counts(spark, caplog):
    participants = spark.createDataFrame([("a",), ("b",), ("c",)], "participant string")
    forms = spark.createDataFrame(
        [(4, "b", 1.0, 2.0), (2, "a", 3.0, 4.0)],
        ["response_id", "participant", *SCORES],
    )
    pairing = PositionalPairing.of(participants, forms, ["response_id"])
    assert pairing.scores().isEmpty()
    assert "3 participants with 2 forms" in caplog.text
    assert pairing.report().collect() == [(3, 2, False)]
    assert [row.verdict for row in sorted(pairing.audit().collect())] == [
        "match",
        "match",
        "no_form",
    ]
    with pytest.raises(CountMismatchError, match="3 participants with 2 forms"):
        pairing.scores(strict=True)
