"""Streaming job that retrains the score model as questionnaire forms arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazeloom.features.scores import join_scores, get_latest_forms, build_model_input
from gazeloom.models.linear import model_to_frame
from gazeloom.models.ridge import train_ridge
from gazeloom.sources.growing import UpsertTable
from gazeloom.sources.store import VersionedTable
from gazeloom.streaming.job import StreamJob


class RidgeTrainingJob(StreamJob):
    """Upserts each participant's latest form into ``current_forms`` and publishes a ``model`` after each batch.

    The form with the highest ``response_id`` is used regardless of arrival order; if it is blank, the
    participant is excluded. ``recordings`` is a materialised feature table, scanned once per refit.
    """

    def __init__(self, spark: SparkSession, folder: str, recordings: DataFrame) -> None:
        super().__init__(spark, folder)
        self.recordings = recordings
        self.forms = UpsertTable(spark, f"{folder}/current_forms", ["participant"])
        self.models = VersionedTable(spark, f"{folder}/model")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.forms.upsert(batch_id, lambda: self._changed_forms(batch_df))
        self.models.write_once(batch_id, self._refit)

    def result(self) -> DataFrame:
        return self.models.latest()

    def _changed_forms(self, batch_df: DataFrame) -> DataFrame:
        incoming_forms = get_latest_forms(batch_df)
        if not self.forms.runs:
            return incoming_forms
        return get_latest_forms(
            incoming_forms.unionByName(
                self.forms.current(incoming_forms.select("participant"))
            )
        )

    def _refit(self) -> DataFrame:
        labelled_df = join_scores(self.recordings, self.forms.current())
        return model_to_frame(self.spark, train_ridge(build_model_input(labelled_df)))
