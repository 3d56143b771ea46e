"""DuckDB SQL for loading and verifying the well mart.

Surrogate keys of new wells and the run timestamp are nondeterministic, so the load queries return
null for them.
"""

from cistern.queries.well_cleaning_sql import RECORDS_CTE, overflows_decimal

_ROUNDED_COLUMNS = """
    hole_depth_m::VARCHAR::DECIMAL(8, 2) AS hole_depth_m,
    depth_to_bedrock_m::VARCHAR::DECIMAL(8, 2) AS depth_to_bedrock_m,
    yield_m3_day::VARCHAR::DECIMAL(10, 2) AS yield_m3_day,
    coord_x::VARCHAR::DECIMAL(12, 4) AS coord_x,
    coord_y::VARCHAR::DECIMAL(12, 4) AS coord_y"""

_CONFORMED_CTE = f"""
delivered AS (
    SELECT DISTINCT *,
           {overflows_decimal("hole_depth_m", 6, 2)} OR {overflows_decimal("depth_to_bedrock_m", 6, 2)}
           OR {overflows_decimal("yield_m3_day", 8, 2)}
           OR {overflows_decimal("coord_x", 8, 4)} OR {overflows_decimal("coord_y", 8, 4)} AS unfit
    FROM well_loads
),
defaulted AS (
    SELECT * EXCLUDE (unfit) REPLACE (
        coalesce(source_name, 'Unknown') AS source_name,
        coalesce(source_type, 'Unknown') AS source_type,
        coalesce(county, 'Unknown') AS county,
        coalesce(hole_depth_m, 0) AS hole_depth_m,
        coalesce(depth_to_bedrock_m, 0) AS depth_to_bedrock_m,
        coalesce(yield_m3_day, 0) AS yield_m3_day,
        coalesce(yield_category, 'Unknown') AS yield_category,
        coalesce(abstraction_purpose, 'Unknown') AS abstraction_purpose,
        coalesce(location_accuracy, 'Unknown') AS location_accuracy,
        coalesce(data_completeness_score, 0) AS data_completeness_score,
        coalesce(has_yield_data, false) AS has_yield_data,
        coalesce(has_depth_data, false) AS has_depth_data,
        coalesce(has_location_data, false) AS has_location_data)
    FROM delivered
    WHERE NOT unfit
),
conformed AS (SELECT * REPLACE ({_ROUNDED_COLUMNS}) FROM defaulted)"""

_UPSERTED_MART = """
SELECT *, 'kept' AS outcome FROM well_mart ANTI JOIN winners USING (well_id)
UNION ALL BY NAME
SELECT id, winners.*, if(id IS NULL, 'inserted', 'updated') AS outcome
FROM winners LEFT JOIN well_mart USING (well_id)
"""

LOAD_WELL_MART = f"""
WITH {RECORDS_CTE},
winners AS (SELECT * EXCLUDE (ingest_seq) REPLACE ({_ROUNDED_COLUMNS}) FROM stored_records)
{_UPSERTED_MART}
"""

CONFORM_WELL_RECORDS = f"WITH {_CONFORMED_CTE} SELECT * FROM conformed"

UPSERT_WELLS = f"""
WITH {_CONFORMED_CTE},
winners AS (
    SELECT * EXCLUDE (record_seq) RENAME (run_at AS processed_at)
    FROM conformed
    QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY run_at DESC, record_seq DESC) = 1
)
{_UPSERTED_MART}
"""

# Columns to compare, in mart schema order, mapped to the placeholder treated as missing like null.
_MISSING_PLACEHOLDERS = {
    **dict.fromkeys(["source_name", "source_type", "county", "townland"], "'Unknown'"),
    **dict.fromkeys(["hole_depth_m", "depth_to_bedrock_m"], "0"),
    "drill_year": "NULL",
    "yield_m3_day": "0",
    **dict.fromkeys(["yield_category", "abstraction_purpose"], "'Unknown'"),
    **dict.fromkeys(["coord_x", "coord_y"], "NULL"),
    "location_accuracy": "'Unknown'",
    "data_completeness_score": "NULL",
    **dict.fromkeys(["has_yield_data", "has_depth_data", "has_location_data"], "NULL"),
}
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(w.{c} IS DISTINCT FROM m.{c}, '{c}', NULL)" for c in _MISSING_PLACEHOLDERS
)
_LOST_VALUE_EXPRS = ", ".join(
    f"if(nullif(w.{c}, {placeholder}) IS NULL AND nullif(m.{c}, {placeholder}) IS NOT NULL, '{c}', NULL)"
    for c, placeholder in _MISSING_PLACEHOLDERS.items()
)

WELL_LOAD_CHANGES = f"""
WITH {_CONFORMED_CTE},
compared AS (
    SELECT well_id, record_seq,
           if(id IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMN_EXPRS})) AS changed_columns,
           if(id IS NULL, NULL, concat_ws(',', {_LOST_VALUE_EXPRS})) AS lost_columns
    FROM conformed w LEFT JOIN well_mart m USING (well_id)
    QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY run_at DESC, record_seq DESC) = 1
)
SELECT well_id, record_seq,
       CASE WHEN changed_columns IS NULL THEN 'new' WHEN changed_columns = '' THEN 'same'
            ELSE 'changed' END AS change,
       changed_columns, lost_columns
FROM compared
"""

SCHEDULED_WELL_LOADS = f"""
WITH {_CONFORMED_CTE},
dated AS (
    SELECT run_at, well_id, unfit,
           id IS NULL AND run_at = min(run_at) FILTER (NOT unfit) OVER (PARTITION BY well_id)
               AS is_new
    FROM delivered LEFT JOIN well_mart USING (well_id)
),
runs AS (
    SELECT run_at, count(*) AS records, count(*) FILTER (unfit) AS rejected,
           count(DISTINCT well_id) FILTER (NOT unfit AND is_new) AS inserted,
           count(DISTINCT well_id) FILTER (NOT unfit AND NOT is_new) AS updated
    FROM dated
    GROUP BY run_at
)
SELECT *, ((SELECT count(*) FROM well_mart) + sum(inserted) OVER (ORDER BY run_at))::BIGINT
              AS mart_rows
FROM runs
"""

VERIFY_WELL_MART = """
WITH counts AS (
    SELECT 'total' AS section, NULL AS label, count(*) AS wells FROM well_mart
    UNION ALL
    SELECT 'county', county, count(*) FROM well_mart WHERE county IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'source_type', source_type, count(*) FROM well_mart
    WHERE source_type IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'yield_category', yield_category, count(*) FROM well_mart GROUP BY 2
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY wells DESC, label NULLS LAST)::INT AS rank,
       label, wells
FROM counts
QUALIFY section <> 'county' OR rank <= 10
"""

WELL_RECORD_VIOLATIONS = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS table_name, rule, checked, violations
    FROM (UNPIVOT (
        SELECT count(*) AS checked, count(nullif(COLUMNS(*), false))
        FROM (SELECT COLUMNS(['well_id', 'source_name', 'source_type', 'county', 'hole_depth_m',
                              'depth_to_bedrock_m', 'yield_m3_day', 'yield_category',
                              'abstraction_purpose', 'location_accuracy', 'data_completeness_score',
                              'has_yield_data', 'has_depth_data', 'has_location_data'])
                         IS NULL AS "\0 is required",
                     length(COLUMNS(['source_name', 'townland'])) > 255 AS "\0 fits its width",
                     length(COLUMNS(['well_id', 'county', 'abstraction_purpose'])) > 100
                         AS "\0 fits its width",
                     length(COLUMNS(['source_type', 'location_accuracy'])) > 50
                         AS "\0 fits its width",
                     length(yield_category) > 30 AS "yield_category fits its width",
                     hole_depth_m NOT BETWEEN 0 AND 5000 AS "hole_depth_m is in range",
                     depth_to_bedrock_m NOT BETWEEN 0 AND 1000 AS "depth_to_bedrock_m is in range",
                     drill_year NOT BETWEEN 1800 AND 2030 AS "drill_year is in range",
                     yield_m3_day < 0 OR NOT isfinite(yield_m3_day) AS "yield_m3_day is in range",
                     data_completeness_score NOT BETWEEN 0 AND 100
                         AS "data_completeness_score is in range"
              FROM {table})
    ) ON COLUMNS(* EXCLUDE checked) INTO NAME rule VALUE violations)"""
    for table in ("well_mart", "well_loads")
)

MART_QUALITY_SUMMARY = """
WITH sums AS (
    SELECT count(*) AS wells, sum(data_completeness_score) AS points,
           count(data_completeness_score) AS scored,
           count(*) FILTER (has_yield_data) AS with_yield,
           count(*) FILTER (has_depth_data) AS with_depth,
           count(*) FILTER (has_location_data) AS with_location
    FROM well_mart
)
SELECT wells,
       (((200 * points + sign(points) * scored) // (2 * scored))::BIGINT * 0.01)::DECIMAL(12, 2)
           AS avg_score,
       with_yield, with_depth, with_location
FROM sums
"""

MOST_COMPLETE_WELLS = """
SELECT row_number() OVER (ORDER BY data_completeness_score DESC NULLS LAST, well_id)::INT AS rank,
       well_id, county, source_type, hole_depth_m, data_completeness_score,
       left(well_id, 20) AS id_label,
       CASE WHEN hole_depth_m <> 0
            THEN printf('%.1fm', round_even((hole_depth_m * 10)::DOUBLE, 0) / 10)
            ELSE 'N/A' END AS depth_label
FROM well_mart
WHERE county IS NOT NULL
QUALIFY rank <= 5
"""
