"""DuckDB SQL for cleaning staged well documents."""

from cistern.queries.well_staging_sql import JSON_MEMBERS_CTE

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
_DIGITS_PATTERN = "[0-9]+(?:_[0-9]+)*"
_MANTISSA_PATTERN = (
    rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})"
)
_NUMBER_PATTERN = (
    rf"[+-]?(?:{_MANTISSA_PATTERN}(?:e[+-]?{_DIGITS_PATTERN})?|inf(?:inity)?)"
)


def _clean_text(column: str) -> str:
    normalized = (
        f"trim(regexp_replace({column}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )
    null_tokens = "('', 'none', 'null', 'n/a', 'na')"
    return f"CASE WHEN lower({normalized}) NOT IN {null_tokens} THEN {normalized} END AS {column}"


def _parse_number(column: str) -> str:
    numeric_text = f"regexp_extract({column}, '(?i)^{_WHITESPACE_PATTERN}*({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}*$', 1)"
    return f"TRY_CAST(replace({numeric_text}, '_', '') AS DOUBLE) AS {column}"


def overflows_decimal(column: str, integer_digits: int, scale: int) -> str:
    """Build a SQL predicate for whether a double rounded to ``scale`` overflows ``integer_digits``."""
    rounded = f"TRY_CAST({column}::VARCHAR AS DECIMAL(30, {scale}))"
    return f"({column} IS NOT NULL AND coalesce(abs({rounded}) >= {10**integer_digits}, true))"


RESOLVED_CTE = f"""{JSON_MEMBERS_CTE},
spellings(target, paths) AS (VALUES
    ('well_id', ['WELL_ID', 'Well_ID', 'well_id']),
    ('source_name', ['SOURCENAM', 'sourcenam']),
    ('source_type', ['SOURCETYP', 'sourcetyp']),
    ('county', ['COUNTY', 'county']),
    ('townland', ['TOWNLAND', 'townland']),
    ('hole_depth', ['HOLEDEPTHM', 'holedepthm']),
    ('bedrock_depth', ['DTB_M', 'dtb_m']),
    ('drill_date', ['DRILL_DATE', 'drill_date']),
    ('well_yield', ['YIELD_M3D', 'yield_m3d', 'YIELD', 'yield']),
    ('abstraction_purpose', ['ABSTRACTIO', 'abstractio', 'ABSTRACTION', 'abstraction']),
    ('x', ['X', 'x', 'geometry.x']),
    ('y', ['Y', 'y', 'geometry.y']),
    ('location_accuracy', ['LOC_ACC', 'loc_acc', 'LOCACC', 'locacc'])
),
aliases AS (
    SELECT target, unnest(paths) AS path, generate_subscripts(paths, 1) AS place,
           len(paths) AS places
    FROM spellings
),
chosen AS (
    SELECT ingest_seq, map(list(target), list(value)) AS raw
    FROM (SELECT ingest_seq, target, first(value ORDER BY place) AS value
          FROM members
          JOIN aliases ON path = if(section = 'geometry', 'geometry.', '') || field
          WHERE truthy OR place = places
          GROUP BY ALL)
    GROUP BY ingest_seq
),
resolved AS (
    SELECT ingest_seq, feed, fetched_at,
           raw['well_id'] AS well_id, raw['source_name'] AS source_name,
           raw['source_type'] AS source_type, raw['county'] AS county, raw['townland'] AS townland,
           raw['hole_depth'] AS hole_depth, raw['bedrock_depth'] AS bedrock_depth,
           raw['drill_date'] AS drill_date, raw['well_yield'] AS well_yield,
           raw['abstraction_purpose'] AS abstraction_purpose, raw['x'] AS x, raw['y'] AS y,
           raw['location_accuracy'] AS location_accuracy
    FROM well_docs LEFT JOIN chosen USING (ingest_seq)
)"""

CLEANED_CTE = f"""{RESOLVED_CTE},
parsed AS (
    SELECT ingest_seq, feed, fetched_at,
           {_clean_text("well_id")}, {_clean_text("source_name")}, {_clean_text("source_type")}, {_clean_text("county")},
           {_clean_text("townland")}, {_clean_text("abstraction_purpose")}, {_clean_text("location_accuracy")},
           {_parse_number("hole_depth")}, {_parse_number("bedrock_depth")}, {_parse_number("drill_date")},
           {_parse_number("well_yield")}, {_parse_number("x")}, {_parse_number("y")}
    FROM resolved
),
cleaned AS (
    SELECT *,
           CASE WHEN hole_depth BETWEEN 0 AND 5000 THEN hole_depth END AS hole_depth_m,
           CASE WHEN bedrock_depth BETWEEN 0 AND 1000 THEN bedrock_depth END AS depth_to_bedrock_m,
           well_yield AS yield_m3_day,
           TRY_CAST(trunc(hole_depth) AS BIGINT) AS whole_depth_m,
           coalesce(hole_depth < 0 OR hole_depth > 5000, false) AS invalid_depth,
           well_yield IS NOT NULL AS has_yield_data,
           coalesce(hole_depth_m, depth_to_bedrock_m) IS NOT NULL AS has_depth_data,
           year(epoch_ms(floor(if(abs(drill_date) < 1e14, drill_date, NULL))::BIGINT)) AS any_year,
           CASE WHEN any_year BETWEEN 1800 AND 2030 THEN any_year::INT END AS drill_year,
           coalesce(x > 0 AND x < 1000000 AND y > 0 AND y < 1200000, false) AS has_location_data,
           coalesce(x <> 0 AND y <> 0, false) AND NOT has_location_data AS invalid_coordinates,
           CASE WHEN NOT invalid_coordinates THEN x END AS coord_x,
           CASE WHEN NOT invalid_coordinates THEN y END AS coord_y,
           (15 * list_count([well_id]) + 10 * list_count([coord_x, coord_y])
            + 5 * list_count([drill_year::VARCHAR, townland]))::INT AS undefaulted_points,
           (undefaulted_points + 15 * list_count([source_type, county])
            + 10 * list_count([hole_depth_m, depth_to_bedrock_m])
            + 5 * list_count([yield_m3_day]))::INT AS raw_score
    FROM parsed
)"""

VALIDATED_CTE = f"""{CLEANED_CTE},
judged AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN length(source_type) > 50 THEN 'source_type' END,
               CASE WHEN length(county) > 100 THEN 'county' END,
               CASE WHEN yield_m3_day < 0 OR {overflows_decimal("yield_m3_day", 8, 2)}
                    THEN 'yield_m3_day' END,
               CASE WHEN {overflows_decimal("coord_x", 8, 4)} THEN 'coord_x' END,
               CASE WHEN {overflows_decimal("coord_y", 8, 4)} THEN 'coord_y' END,
               CASE WHEN length(location_accuracy) > 50 THEN 'location_accuracy' END) AS failures,
           CASE WHEN well_id IS NULL THEN 'missing_well_id'
                WHEN ingest_seq > min(ingest_seq) OVER (PARTITION BY well_id) THEN 'duplicate'
                WHEN failures <> '' THEN 'invalid' ELSE 'valid' END AS verdict
    FROM cleaned
)"""

RECORDS_CTE = f"""{VALIDATED_CTE},
records AS (
    SELECT ingest_seq, rtrim(left(well_id, 100), ' ') AS well_id,
           coalesce(rtrim(left(source_name, 255), ' '), 'Unknown') AS source_name,
           coalesce(source_type, 'Unknown') AS source_type, coalesce(county, 'Unknown') AS county,
           rtrim(left(townland, 255), ' ') AS townland,
           coalesce(hole_depth_m, 0) AS hole_depth_m,
           coalesce(depth_to_bedrock_m, 0) AS depth_to_bedrock_m,
           drill_year, coalesce(well_yield, 0) AS yield_m3_day,
           CASE WHEN well_yield IS NULL THEN 'Unknown'
                WHEN well_yield < 10 THEN 'Low (<10 m³/day)'
                WHEN well_yield < 100 THEN 'Medium (10-100 m³/day)'
                WHEN well_yield < 500 THEN 'High (100-500 m³/day)'
                ELSE 'Very High (500+ m³/day)' END AS yield_category,
           coalesce(rtrim(left(abstraction_purpose, 100), ' '), 'Unknown') AS abstraction_purpose,
           coord_x, coord_y, coalesce(location_accuracy, 'Unknown') AS location_accuracy,
           undefaulted_points + 55 AS data_completeness_score,
           has_yield_data, has_depth_data, has_location_data
    FROM judged
    WHERE verdict = 'valid'
),
stored_records AS (
    SELECT * FROM records QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY well_id)
)"""

RESOLVE_ALIASES = (
    f"WITH {RESOLVED_CTE} SELECT * EXCLUDE (feed, fetched_at) FROM resolved"
)

CLEAN_TEXT_FIELDS = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, well_id, source_name, source_type, county, townland, abstraction_purpose,
       location_accuracy
FROM cleaned
"""

CLEAN_MEASURES = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, hole_depth_m, depth_to_bedrock_m, yield_m3_day, whole_depth_m, invalid_depth,
       has_yield_data, has_depth_data
FROM cleaned
"""

DRILL_YEARS = f"WITH {CLEANED_CTE} SELECT ingest_seq, drill_year FROM cleaned"

VALIDATE_COORDINATES = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, coord_x, coord_y, has_location_data, invalid_coordinates FROM cleaned
"""

DEDUP_FIRST_WELL = f"""
WITH {CLEANED_CTE}
SELECT well_id, ingest_seq, feed, fetched_at, count(*) OVER well - 1 AS duplicates
FROM cleaned
WHERE well_id IS NOT NULL
WINDOW well AS (PARTITION BY well_id)
QUALIFY ingest_seq = min(ingest_seq) OVER well
"""

COMPLETENESS_SCORES = f"""
WITH {CLEANED_CTE}
SELECT ingest_seq, raw_score, undefaulted_points + 55 AS stored_score FROM cleaned
"""

REJECTED_DOCUMENTS = f"""
WITH {VALIDATED_CTE}
SELECT ingest_seq, well_id, verdict AS reason,
       CASE WHEN verdict = 'invalid' THEN failures END AS failed_rules
FROM judged
WHERE verdict <> 'valid'
"""

BUILD_WELL_RECORDS = f"WITH {RECORDS_CTE} SELECT * FROM records"

TRANSFORM_STATS = f"""
WITH {VALIDATED_CTE}
SELECT count(*) AS total,
       count(*) FILTER (verdict = 'valid') AS valid,
       count(*) FILTER (verdict = 'missing_well_id') AS missing_well_id,
       count(*) FILTER (verdict = 'duplicate') AS duplicates,
       count(*) FILTER (verdict = 'invalid') AS validation_errors,
       count(*) FILTER (is_first AND county IS NULL) AS missing_county,
       count(*) FILTER (is_first AND invalid_depth) AS invalid_depth,
       count(*) FILTER (is_first AND invalid_coordinates) AS invalid_coordinates,
       count(*) FILTER (is_first AND has_yield_data) AS has_yield,
       count(*) FILTER (is_first AND has_depth_data) AS has_depth
FROM (SELECT *, verdict IN ('valid', 'invalid') AS is_first FROM judged)
"""

FEED_QUALITY = f"""
WITH {VALIDATED_CTE}
SELECT feed, count(*) AS documents,
       count(*) FILTER (verdict = 'valid') AS valid,
       count(*) FILTER (verdict = 'missing_well_id') AS missing_well_id,
       count(*) FILTER (verdict = 'duplicate') AS duplicates,
       count(*) FILTER (verdict = 'invalid') AS validation_errors,
       100 * valid / documents AS quality_pct,
       avg(raw_score) FILTER (verdict = 'valid') AS mean_raw_score
FROM judged
GROUP BY feed
"""

DUPLICATE_WELL_AUDIT = f"""
WITH {VALIDATED_CTE}
SELECT well_id, count(*) AS documents, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       count(DISTINCT feed) AS feeds, count(DISTINCT county) AS counties,
       min(hole_depth_m) AS min_depth_m, max(hole_depth_m) AS max_depth_m,
       bool_or(verdict = 'invalid') AND bool_or(failures = '') AS lost
FROM judged
WHERE well_id IS NOT NULL
GROUP BY well_id
HAVING count(*) > 1
"""

TOP_COUNTIES_FROM_STAGING = f"""
WITH {RECORDS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, county)::INT AS rank, county, count(*) AS wells
FROM stored_records
GROUP BY county
QUALIFY rank <= 10
"""
