"""DuckDB SQL for cross-dataset checks and headline figures."""

from cistern.queries import indicators_sql, vehicles_sql, well_analysis_sql
from cistern.queries.well_cleaning_sql import CLEANED_CTE, VALIDATED_CTE


def _reconciliation_sql(dataset: str, staged_keys: str, mart: str, key: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS staged_rows, (SELECT count(*) FROM {mart}) AS mart_rows,
       count(*) - count(staged_key) AS keyless_rows, count(DISTINCT {key}) AS keys_in_both,
       count(DISTINCT staged_key) - count(DISTINCT {key}) AS keys_only_staged,
       (SELECT count(*) FROM {mart}) - count(DISTINCT {key}) AS keys_only_mart
FROM ({staged_keys}) staged(staged_key) LEFT JOIN {mart} ON staged_key = {key}
"""


_WELL_KEYS = "SELECT rtrim(left(well_id, 100), ' ') FROM cleaned"
_VEHICLE_KEYS = "SELECT nullif(trim(vehicle_id, ' '), '') FROM vehicle_changes"

RECONCILE_LAYERS = f"""
WITH {CLEANED_CTE}
{_reconciliation_sql("wells", _WELL_KEYS, "well_mart", "well_id")}
UNION ALL
{_reconciliation_sql("vehicles", _VEHICLE_KEYS, "vehicle_mart", "vehicle_id")}
"""

QUALITY_RATE = f"""
WITH {VALIDATED_CTE}, {vehicles_sql.VALID_CHANGES_CTE},
datasets(dataset, total, valid) AS (
    SELECT 'wells', count(*), count(*) FILTER (verdict = 'valid') FROM judged
    UNION ALL
    SELECT 'vehicles', (SELECT count(*) FROM vehicle_changes), count(*) FROM valid_changes
    UNION ALL
    SELECT 'indicators', count(*), count(*) FILTER ({indicators_sql.IS_VALID}) FROM indicator_values
)
SELECT *, 100 * valid / nullif(total, 0) AS quality_pct
FROM (SELECT * FROM datasets
      UNION ALL
      SELECT 'all', sum(total)::BIGINT, sum(valid)::BIGINT FROM datasets)
"""

HEADLINE_FIGURES = f"""
WITH summary AS ({well_analysis_sql.SUMMARY_STATISTICS}),
correlations AS ({well_analysis_sql.DEPTH_YIELD_CORRELATION}),
adoption AS (
    SELECT count(*) FILTER (model_year = 2018) AS base,
           count(*) FILTER (model_year = 2023) AS latest
    FROM vehicle_mart
),
ranges AS ({vehicles_sql.VEHICLE_RANGE_BY_YEAR}),
economies AS ({indicators_sql.GDP_POPULATION_CORRELATION})
SELECT dataset, metric, value::DOUBLE AS value
FROM (VALUES
    ('wells', 'records', (SELECT total_records::DOUBLE FROM summary)),
    ('wells', 'counties', (SELECT unique_counties FROM summary)),
    ('wells', 'mean_depth', (SELECT avg_depth_m FROM summary)),
    ('wells', 'mean_yield', (SELECT avg_yield_m3_day FROM summary)),
    ('wells', 'depth_yield_r', (SELECT r FROM correlations WHERE scope = 'all')),
    ('vehicles', 'records', (SELECT count(*) FROM vehicle_mart)),
    ('vehicles', 'growth_pct', (SELECT 100 * (latest - base) / nullif(base, 0) FROM adoption)),
    ('vehicles', 'mean_range_2018', (SELECT mean_rated_range FROM ranges WHERE model_year = 2018)),
    ('vehicles', 'mean_range_2023', (SELECT mean_rated_range FROM ranges WHERE model_year = 2023)),
    ('indicators', 'records', (SELECT count(*) FROM ({indicators_sql.LOAD_INDICATOR_MART}))),
    ('indicators', 'gdp_population_r', (SELECT r FROM economies)),
    ('indicators', 'countries', (SELECT countries FROM economies))
) figures(dataset, metric, value)
"""
