"""DuckDB SQL for vehicle mart loads and trend analysis."""

VALID_CHANGES_CTE = """
valid_changes AS (
    SELECT * REPLACE (trim(vehicle_id, ' ') AS vehicle_id)
    FROM vehicle_changes
    WHERE trim(vehicle_id, ' ') <> '' AND model_year IS NOT NULL AND modified_at IS NOT NULL
      AND (electric_range IS NULL OR isfinite(electric_range) AND electric_range >= 0)
)"""

_LATEST_CHANGES_CTE = f"""{VALID_CHANGES_CTE},
newest AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY modified_at DESC, change_id DESC) = 1
)"""

_HIGH_WATER_MARK = "(SELECT max(modified_at) FROM vehicle_mart)"


def _upsert_sql(upsert_condition: str) -> str:
    return f"""
WITH {_LATEST_CHANGES_CTE},
applied AS (
    SELECT newest.* EXCLUDE (change_id, staged_at),
           if(stored.vehicle_id IS NULL, 'inserted', 'updated') AS outcome
    FROM newest LEFT JOIN vehicle_mart stored ON stored.vehicle_id = newest.vehicle_id
    WHERE coalesce({upsert_condition}, true)
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM vehicle_mart ANTI JOIN applied USING (vehicle_id)
"""


LOAD_VEHICLE_MART = _upsert_sql("newest.modified_at >= stored.modified_at")

LOAD_VEHICLES_INCREMENTAL = _upsert_sql(f"newest.modified_at >= {_HIGH_WATER_MARK}")

VEHICLE_LATE_CHANGES = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT vehicle_id, if(stored.modified_at IS NULL, 'missing', 'stale') AS problem, change_id,
       newest.modified_at, staged_at, stored.modified_at AS stored_modified_at
FROM newest LEFT JOIN vehicle_mart stored USING (vehicle_id)
WHERE newest.modified_at < {_HIGH_WATER_MARK} AND coalesce(stored.modified_at < newest.modified_at, true)
"""

VEHICLE_ADOPTION_GROWTH = """
WITH years AS (SELECT model_year, count(*) AS vehicles FROM vehicle_mart GROUP BY model_year)
SELECT y.model_year, y.vehicles, sum(y.vehicles) OVER (ORDER BY y.model_year)::BIGINT AS fleet,
       100 * (y.vehicles - earlier.vehicles) / earlier.vehicles AS growth_pct,
       100 * (y.vehicles - base.vehicles) / base.vehicles AS growth_since_2018_pct
FROM years y
LEFT JOIN years earlier ON earlier.model_year = y.model_year - 1
LEFT JOIN years base ON base.model_year = if(y.model_year >= 2018, 2018, NULL)
"""

VEHICLE_RANGE_BY_YEAR = """
SELECT model_year, count(*) AS vehicles,
       count(*) FILTER (isfinite(electric_range) AND electric_range > 0) AS rated,
       avg(electric_range) FILTER (isfinite(electric_range) AND electric_range > 0)
           AS mean_rated_range,
       avg(electric_range) FILTER (isfinite(electric_range)) AS mean_range
FROM vehicle_mart
GROUP BY model_year
"""
