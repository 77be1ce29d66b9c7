"""Check that queries run on empty tables and on a single labelled recording."""

import pytest

from gazeloom.plans import models
from gazeloom.plans.catalog import QUERIES
from tests import made_up
from tests.running import run_queries_concurrently, selected

# Expected row counts for models that need neither cross-validation folds nor a train/test split.
ROWS_FOR_ONE_RECORDING = {
    "chance_baseline": 1,
    "linear_regression_fit": 1,
    "bayesian_ridge_fit": 16,
    "score_recordings": 1,
}


@pytest.fixture(scope="module")
def on_one_recording(spark, tmp_path_factory, request):
    source_metadata = {
        "file_name": "a.csv",
        "row_in_file": 1,
        "exported_at": made_up.START_TIME,
    }
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("one"),
        gaze_samples=[{**source_metadata, "participant": "P", "recording": "R"}],
        questionnaire_post=[
            {"response_id": 1, "participant": "P", "score_extended": 120.0}
        ],
    )
    return run_queries_concurrently(
        spark, selected(request, test_one_recording), data_dir
    )


@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES.values() if query.__module__ == models.__name__],
)
def test_one_recording(on_one_recording, query):
    assert on_one_recording[query].result().count() == ROWS_FOR_ONE_RECORDING.get(
        query.__name__, 0
    )
