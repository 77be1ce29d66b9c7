"""Test full-size tree models, model comparison and feature selection on study data using held-out metrics."""

import numpy as np
import pytest
from gazeloom.plans import models
from gazeloom.plans.scores_sql import STRATIFIED_KFOLD_ASSIGN
from tests import brute_force
from tests.compare import ReferenceDesignMatrix, approx, to_sorted_pandas, sql_to_pandas


@pytest.fixture(scope="module")
def design(study):
    return ReferenceDesignMatrix(study)


def chance_accuracy(design):
    return (design.rows.label.value_counts(normalize=True) ** 2).sum()


def assert_sensible_ranking(ranking):
    ranking = ranking.sort_values(
        ["importance", "feature"], ascending=[False, True]
    ).set_index("feature")
    assert ranking.feature_rank.tolist() == list(range(1, 16))
    assert ranking.importance.sum() == pytest.approx(1)
    rank = ranking.feature_rank
    assert max(rank.mean_diff_right, rank.mean_diff_left) < min(
        rank.mean_long, rank.std_long
    )


@pytest.mark.parametrize(
    "query",
    [models.extra_trees_cv, models.tree_classifier_cv, models.forest_classifier_cv],
)
def test_classifier_cross_validation(spark, design, query):
    result = to_sorted_pandas(query(spark, design.data_dir))
    assert (
        result.fold.tolist()
        == to_sorted_pandas(
            sql_to_pandas(STRATIFIED_KFOLD_ASSIGN, design.data_dir)
        ).fold.tolist()
    )
    assert 0.25 < brute_force.rmse(result.prediction, design.y) / design.y.std() < 0.95
    assert (result.prediction == design.y).mean() > chance_accuracy(design)
    for fold, rows in result.groupby("fold"):
        assert set(rows.prediction) <= set(result.label[result.fold != fold])
        assert rows.fold_accuracy.to_numpy() == approx(
            (rows.prediction == rows.label).mean()
        )


@pytest.mark.parametrize(
    ("query", "worst"),
    [
        (models.tree_regressor_cv, 0.95),
        (models.forest_regressor_cv, 0.8),
        (models.boosted_regressor_cv, 0.8),
    ],
)
def test_regressor_cross_validation(spark, design, query, worst):
    result = to_sorted_pandas(query(spark, design.data_dir))
    assert result.fold.tolist() == design.folds(5).tolist()
    assert 0.25 < brute_force.rmse(result.prediction, design.y) / design.y.std() < worst
    for _, rows in result.groupby("fold"):
        assert rows.fold_rmse.to_numpy() == approx(
            brute_force.rmse(rows.prediction, rows.label)
        )


def test_classifier_comparison(spark, design):
    result = models.compare_classifiers(spark, design.data_dir).toPandas()
    rows_per_model = result.groupby("model").size().to_dict()
    assert rows_per_model == {
        "chance": 1,
        "decision_tree": 10,
        "extra_trees": 10,
        "random_forest": 10,
    }
    assert result.accuracy.to_numpy() == approx(result.n_correct / result.n_rows)
    for _, rows in result.groupby("model"):
        assert rows.n_rows.sum() == len(design.y)
        assert rows.mean_accuracy.to_numpy() == approx(rows.accuracy.mean())
        assert rows.std_accuracy.to_numpy() == approx(rows.accuracy.std(ddof=0))
    tree_results = result[result.fold >= 0]
    assert tree_results.mean_accuracy.between(chance_accuracy(design), 0.5).all()
    assert (
        result.model[result.is_best].tolist()
        == [tree_results.model[tree_results.mean_accuracy.idxmax()]] * 10
    )


def test_regressor_comparison(spark, design):
    result = models.compare_regressors(spark, design.data_dir).toPandas()
    assert len(result) == 25
    assert (
        result.model[result.is_best].tolist()
        == [result.model[result.mean_rmse.idxmin()]] * 5
    )
    for _, rows in result.groupby("model"):
        _, q1, q2, q3, _ = sorted(rows.rmse)
        is_inlier = rows.rmse.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        whiskers = rows.rmse[is_inlier].min(), rows.rmse[is_inlier].max()
        stats = rows[
            ["mean_rmse", "std_rmse", "q1", "q2", "q3", "whisker_low", "whisker_high"]
        ].to_numpy()
        assert stats == approx(
            [[rows.rmse.mean(), rows.rmse.std(ddof=0), q1, q2, q3, *whiskers]] * 5
        )
        assert rows.is_outlier.tolist() == (~is_inlier).tolist()


def test_feature_importance(spark, design):
    result = models.feature_importance(spark, design.data_dir).toPandas()
    assert_sensible_ranking(result)
    assert (result.importance_std > 0).all()
    assert set(result.n_train) == {len(design.y) * 7 // 10}


def test_feature_selection(spark, design):
    result = models.feature_selection_run(spark, design.data_dir).toPandas()
    assert_sensible_ranking(result)
    by_rank = result.set_index("feature_rank").sort_index()
    assert by_rank.test_rmse.isna().tolist() == [True] + [False] * 14
    assert (
        by_rank.selected.tolist()
        == (by_rank.index <= by_rank.test_rmse.idxmin()).tolist()
    )
    assert 0.25 < by_rank.test_rmse.min() / design.y.std() < 0.95
