"""External validation of the score model on data from another site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from gazeloom.features.recordings import features
from gazeloom.features.scores import join_scores, with_label
from gazeloom.jobs.ingest import ingest_exports, ingest_questionnaires, scores_in_order
from gazeloom.jobs.training import with_predictions
from gazeloom.models.metrics import rmse, with_metrics
from gazeloom.models.ridge import train_ridge
from gazeloom.runtime import checkpoint, run_concurrently, work_files
from gazeloom.sources.questionnaires import Questionnaires
from gazeloom.sources.store import publish

_PARTICIPANT_COLUMNS = ("participant", "n_recordings", "label", "prediction")


@work_files()
def validate_on_site(
    design: DataFrame,
    export_dir: str,
    questionnaires: Questionnaires,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Train a ridge model on ``design`` and write the mean ``prediction`` per labelled participant at another site.

    ``rmse`` and ``bias`` are computed over those participants, and ``baseline_rmse`` is the error of predicting the mean
    training label. The result is empty if there are no training rows or questionnaires cannot be matched to participants.
    """
    spark = design.sparkSession
    model, recordings, responses = run_concurrently(
        spark,
        [
            lambda: train_ridge(design),
            lambda: checkpoint(features(ingest_exports(spark, export_dir, output_dir))),
            lambda: ingest_questionnaires(spark, questionnaires, output_dir),
        ],
    )
    participant_aggs = count("*").alias("n_recordings"), avg("prediction").alias(
        "prediction"
    )
    predictions = (
        with_predictions(recordings, model)
        .groupBy("participant")
        .agg(*participant_aggs)
    )
    labelled = with_label(
        join_scores(
            predictions, scores_in_order(recordings, responses, output_dir, strict)
        )
    )
    labelled = checkpoint(
        labelled.withColumn("baseline", design.select(avg("label")).scalar())
    )
    metrics = {
        "rmse": rmse(),
        "bias": expr("avg(prediction - label)"),
        "baseline_rmse": rmse("baseline"),
    }
    report = with_metrics(labelled, "baseline", **metrics).select(
        *_PARTICIPANT_COLUMNS, *metrics
    )
    return publish(report, output_dir, "validation")
