"""DuckDB reference SQL used in tests to validate the only ``models`` query expressible in SQL."""

from gazeloom.names import FEATURES
from gazeloom.plans.features_sql import unpivot_sql
from gazeloom.plans.scores_sql import DESIGN_MATRIX

_DESIGN_WITH_FOLDS = f"""
    SELECT *, ntile(5) OVER (ORDER BY participant, recording) AS fold FROM ({DESIGN_MATRIX})
    QUALIFY count(*) OVER () >= 5"""

SINGLE_FEATURE_SCREENING = f"""
    WITH points AS ({unpivot_sql(_DESIGN_WITH_FOLDS)}),
         lines AS (
             SELECT feature, held_out AS fold, if(min(value) = max(value), 0, regr_slope(label, value)) AS slope,
                    avg(label) - slope * avg(value) AS intercept
             FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS held_out FROM points)
             WHERE fold <> held_out GROUP BY feature, held_out),
         errors AS (
             SELECT feature, sqrt(avg((intercept + slope * value - label) ^ 2)) AS rmse
             FROM points JOIN lines USING (feature, fold) GROUP BY feature, fold)
    SELECT feature, avg(rmse) AS mean_rmse, stddev_pop(rmse) AS std_rmse,
           row_number() OVER (ORDER BY round(avg(rmse), 9), list_position({list(FEATURES)}, feature)) = 1 AS is_best
    FROM errors GROUP BY feature"""
