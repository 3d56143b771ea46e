"""DuckDB SQL for the expected streaming output after all input is processed."""

from cistern.queries.vehicles_sql import LOAD_VEHICLE_MART
from cistern.queries.well_cleaning_sql import CLEANED_CTE

CURRENT_VEHICLES = f"SELECT * EXCLUDE (outcome) FROM ({LOAD_VEHICLE_MART})"

DAILY_QUALITY = f"""
WITH {CLEANED_CTE}
SELECT feed, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS documents,
       count(*) FILTER (well_id IS NULL) AS missing_well_id,
       count(*) FILTER (county IS NULL) AS missing_county,
       count(*) FILTER (invalid_depth) AS invalid_depth,
       count(*) FILTER (invalid_coordinates) AS invalid_coordinates,
       count(*) FILTER (has_yield_data) AS has_yield,
       count(*) FILTER (has_depth_data) AS has_depth
FROM cleaned
GROUP BY ALL
"""
