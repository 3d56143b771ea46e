"""DuckDB SQL for well mart statistics."""


def correlation(x: str, y: str, min_pairs: int = 2) -> str:
    """Build SQL for Pearson's r (null if undefined). Both columns must be null in the same rows."""
    is_defined = (
        f"count({x}) >= {min_pairs} AND min({x}) < max({x}) AND min({y}) < max({y})"
    )
    return f"CASE WHEN {is_defined} THEN corr({x}, {y}) END"


def _quantile(column: str, q: float) -> str:
    """Build SQL for a quantile rounded to four decimals, which is exact for those used here."""
    return f"quantile_cont({column}::DOUBLE, {q})::DECIMAL(18, 4)"


def _parse_number(column: str) -> str:
    pattern = r"(?i)\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)\s*"
    return f"if(regexp_full_match({column}, '{pattern}'), TRY_CAST({column} AS DOUBLE), NULL)"


def _depth_band(depth: str) -> str:
    return f"""CASE WHEN {depth} > 200 THEN 'Ultra Deep (>200m)'
        WHEN {depth} > 100 THEN 'Very Deep (100-200m)' WHEN {depth} > 60 THEN 'Deep (60-100m)'
        WHEN {depth} > 30 THEN 'Medium (30-60m)' WHEN {depth} > 0 THEN 'Shallow (<30m)' END"""


def _histogram(values_sql: str, bins: int, summary_exprs: str) -> str:
    return f"""
WITH binned(v) AS ({values_sql}),
extent AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low,
           if(min(v) = max(v), 1, max(v) - min(v)) AS span
    FROM binned HAVING count(v) > 0
),
edges AS (
    SELECT bin_no, low * {bins} + span * (bin_no - 1) AS lower, lower + span AS upper
    FROM (SELECT *, unnest(range(1, {bins} + 1))::INT AS bin_no FROM extent)
)
SELECT bin_no, lower / {bins} AS lower_edge, upper / {bins} AS upper_edge,
       (SELECT count(*) FROM binned
        WHERE v * {bins} >= lower AND (v * {bins} < upper OR bin_no = {bins})) AS wells,
       {summary_exprs}
FROM edges
"""


PREPARE_ANALYSIS_FRAME = f"""
SELECT well_id, county, source_type, depth_m, yield_m3_day, completeness_score,
       {_depth_band("depth_m")} AS depth_category,
       CASE WHEN yield_m3_day > 500 THEN 'Very High (>500)'
            WHEN yield_m3_day > 100 THEN 'High (100-500)'
            WHEN yield_m3_day > 50 THEN 'Medium (50-100)' WHEN yield_m3_day > 10 THEN 'Low (10-50)'
            WHEN yield_m3_day > 0 THEN 'Very Low (<10)' END AS yield_category,
       if(isnan(latitude), NULL, latitude) AS latitude,
       if(isnan(longitude), NULL, longitude) AS longitude
FROM (SELECT * REPLACE ({_parse_number("yield_m3_day")} AS yield_m3_day),
             {_parse_number("hole_depth_m")} AS depth_m,
             {_parse_number("data_completeness_score")} AS completeness_score
      FROM well_extracts)
"""

FIELD_AVAILABILITY = f"""
WITH counts AS (
    SELECT count(*) AS total,
           count(COLUMNS(['well_id', 'county', 'source_type', 'depth_m', 'yield_m3_day',
                          'latitude', 'longitude']))
    FROM ({PREPARE_ANALYSIS_FRAME})
)
SELECT field, present, 100 * present / nullif(total, 0) AS available_pct,
       CASE WHEN available_pct > 80 THEN 'green' WHEN available_pct > 50 THEN 'orange'
            ELSE 'red' END AS grade
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total) INTO NAME field VALUE present)
"""

SUMMARY_STATISTICS = """
SELECT count(*) AS total_records, count(DISTINCT county) AS unique_counties,
       count(DISTINCT source_type) AS unique_source_types, avg(hole_depth_m) AS avg_depth_m,
       avg(yield_m3_day) AS avg_yield_m3_day, avg(data_completeness_score) AS avg_completeness
FROM well_mart
"""

TOP_COUNTIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, county)::INT AS rank, county, count(*) AS wells
FROM well_mart
WHERE county IS NOT NULL
GROUP BY county
QUALIFY rank <= 15
"""

CATEGORY_SHARES = """
SELECT dimension, label, count(*) AS wells,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label)::INT AS rank
FROM (UNPIVOT well_mart ON source_type, yield_category INTO NAME dimension VALUE label)
GROUP BY dimension, label
"""

TOP_COUNTIES_BY_MEAN = """
SELECT measure,
       row_number() OVER (
           PARTITION BY measure ORDER BY avg(v) DESC NULLS LAST, county)::INT AS rank,
       county, count(v) AS n, avg(v) AS mean
FROM well_mart UNPIVOT INCLUDE NULLS (v FOR measure IN (hole_depth_m, yield_m3_day))
WHERE county IS NOT NULL
GROUP BY measure, county
QUALIFY rank <= 10
"""

YIELD_BY_SOURCE_TYPE = """
SELECT source_type, count(yield_m3_day) AS n, avg(yield_m3_day) AS mean_yield,
       row_number() OVER (ORDER BY avg(yield_m3_day) NULLS LAST, source_type)::INT AS rank
FROM well_mart
WHERE source_type IS NOT NULL
GROUP BY source_type
"""

DISTRIBUTION_STATS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS measure, count({name}) AS n, avg({name}) AS mean,
           min({name})::DOUBLE AS minimum, {_quantile(name, 0.5)}::DOUBLE AS median,
           {_quantile(name, 0.95)}::DOUBLE AS p95, max({name})::DOUBLE AS maximum
    FROM well_mart"""
    for name in ("hole_depth_m", "yield_m3_day", "data_completeness_score")
)

DEPTH_HISTOGRAM = _histogram(
    "SELECT hole_depth_m FROM well_mart",
    50,
    """(SELECT avg(hole_depth_m) FROM well_mart) AS mean_depth_m,
       (SELECT median(hole_depth_m::DOUBLE) FROM well_mart) AS median_depth_m""",
)

_YIELD_TRIM_THRESHOLD = f"(SELECT {_quantile('yield_m3_day', 0.95)} FROM well_mart)"

YIELD_TRIMMED_HISTOGRAM = _histogram(
    f"SELECT yield_m3_day FROM well_mart WHERE yield_m3_day <= {_YIELD_TRIM_THRESHOLD}",
    50,
    f"{_YIELD_TRIM_THRESHOLD}::DOUBLE AS yield_cut, (SELECT avg(yield_m3_day) FROM well_mart) AS mean_yield",
)

COMPLETENESS_HISTOGRAM = _histogram(
    "SELECT data_completeness_score::DECIMAL(12, 1) FROM well_mart",
    20,
    "(SELECT avg(data_completeness_score) FROM well_mart) AS mean_score",
)

DEPTH_BAND_COUNTS = f"""
SELECT band_no, depth_category, count(well_id) AS wells
FROM (VALUES (1, 'Shallow (<30m)'), (2, 'Medium (30-60m)'), (3, 'Deep (60-100m)'),
             (4, 'Very Deep (100-200m)'), (5, 'Ultra Deep (>200m)')) bands(band_no, depth_category)
LEFT JOIN well_mart ON depth_category = {_depth_band("hole_depth_m")}
GROUP BY band_no, depth_category
"""

YIELD_HEATMAP = f"""
WITH wells AS (
    SELECT {_depth_band("hole_depth_m")} AS depth_category, source_type, yield_m3_day
    FROM well_mart
    WHERE source_type IS NOT NULL AND yield_m3_day IS NOT NULL AND hole_depth_m > 0
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT depth_category) FROM wells)) AS depth_category, source_type
    FROM (SELECT DISTINCT source_type FROM wells)
)
SELECT depth_category, source_type, count(yield_m3_day) AS wells, avg(yield_m3_day) AS mean_yield
FROM grid LEFT JOIN wells USING (depth_category, source_type)
GROUP BY ALL
"""

_DEPTH_FENCES_CTE = f"""
boxes AS (
    SELECT source_type, {_quantile("hole_depth_m", 0.25)} AS q1,
           {_quantile("hole_depth_m", 0.5)} AS q2, {_quantile("hole_depth_m", 0.75)} AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM well_mart
    GROUP BY source_type
),
fenced AS (
    SELECT *, hole_depth_m BETWEEN low AND high AS inside
    FROM well_mart JOIN boxes USING (source_type)
)"""

DEPTH_BOX_STATS = f"""
WITH {_DEPTH_FENCES_CTE}
SELECT source_type, count(hole_depth_m) AS n,
       q1::DOUBLE AS q1, q2::DOUBLE AS median, q3::DOUBLE AS q3,
       least(min(hole_depth_m) FILTER (hole_depth_m >= low), q1)::DOUBLE AS whisker_low,
       greatest(max(hole_depth_m) FILTER (hole_depth_m <= high), q3)::DOUBLE AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY source_type, q1, q2, q3
"""

DEPTH_OUTLIERS = f"""
WITH {_DEPTH_FENCES_CTE}
SELECT well_id, source_type, hole_depth_m, if(hole_depth_m < low, 'low', 'high') AS side,
       if(hole_depth_m < low, low, high)::DOUBLE AS fence
FROM fenced
WHERE NOT inside
"""

DEPTH_OUTLIER_ROUNDS = """
WITH RECURSIVE peeled AS (
    SELECT source_type, count(*) AS wells, 0 AS rounds, list(hole_depth_m::DOUBLE) AS depths
    FROM well_mart
    WHERE source_type IS NOT NULL AND hole_depth_m > 0
    GROUP BY source_type
    UNION ALL
    SELECT source_type, wells, rounds + 1, rest
    FROM (SELECT *, [d FOR d IN depths
                     IF d::DECIMAL(18, 4) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)]
                    AS rest
          FROM (SELECT *, list_aggregate(depths, 'quantile_cont', 0.25)::DECIMAL(18, 4) AS q1,
                       list_aggregate(depths, 'quantile_cont', 0.75)::DECIMAL(18, 4) AS q3
                FROM peeled))
    WHERE len(rest) < len(depths)
)
SELECT source_type, wells, rounds, len(depths) AS kept, list_min(depths) AS min_depth_m,
       list_max(depths) AS max_depth_m, list_avg(depths) AS mean_depth_m
FROM peeled
QUALIFY rounds = max(rounds) OVER (PARTITION BY source_type)
"""

_TRIMMED_PAIRS_CTE = f"""
pairs AS (
    SELECT well_id, hole_depth_m AS x, yield_m3_day AS y FROM well_mart WHERE x + y IS NOT NULL
),
trimmed AS (
    SELECT * FROM pairs
    WHERE x <= (SELECT {_quantile("x", 0.95)} FROM pairs)
      AND y <= (SELECT {_quantile("y", 0.95)} FROM pairs)
)"""

DEPTH_YIELD_TRIMMED_POINTS = f"""
WITH {_TRIMMED_PAIRS_CTE}
SELECT well_id, x::DOUBLE AS depth_m, y::DOUBLE AS yield_m3_day FROM trimmed
"""

DEPTH_YIELD_CORRELATION = f"""
WITH {_TRIMMED_PAIRS_CTE}
SELECT 'all' AS scope, count(*) AS pairs, {correlation("x", "y", 11)} AS r FROM pairs
UNION ALL
SELECT 'trimmed', count(*), {correlation("x", "y")} FROM trimmed
"""

DEPTH_YIELD_TREND = f"""
WITH {_TRIMMED_PAIRS_CTE},
line AS (
    SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           min(x) AS low, max(x) AS high
    FROM trimmed
    HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT point_no, low + (high - low) * point_no / 99 AS depth_m,
       intercept + slope * depth_m AS fitted_yield, slope, intercept
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM line)
"""

COUNTY_PROFILE = f"""
WITH wells AS (
    SELECT *, count(source_type) OVER (PARTITION BY county, source_type) AS of_type,
           hole_depth_m > 0 AND has_yield_data AND yield_m3_day IS NOT NULL AS measured,
           if(measured, hole_depth_m, NULL) AS x, if(measured, yield_m3_day, NULL) AS y
    FROM well_mart
    WHERE county IS NOT NULL
)
SELECT county, count(*) AS wells,
       first(source_type ORDER BY of_type DESC, source_type) AS dominant_type,
       avg(hole_depth_m) AS mean_depth_m, avg(yield_m3_day) AS mean_yield,
       avg(hole_depth_m) FILTER (hole_depth_m > 0) AS measured_depth_m,
       avg(yield_m3_day) FILTER (has_yield_data) AS measured_yield,
       count(x) AS pairs, {correlation("x", "y", 11)} AS r,
       CASE WHEN count(x) > 10 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM wells
GROUP BY county
"""

DRILLING_BY_YEAR = """
WITH years AS (
    SELECT county, drill_year, count(*) AS wells,
           avg(hole_depth_m) FILTER (hole_depth_m > 0) AS mean_depth_m
    FROM well_mart
    WHERE county IS NOT NULL AND drill_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.county, y.drill_year, y.wells,
       sum(y.wells) OVER (PARTITION BY y.county ORDER BY y.drill_year)::BIGINT AS wells_to_date,
       100 * (y.wells - earlier.wells) / earlier.wells AS growth_pct, y.mean_depth_m
FROM years y
LEFT JOIN years earlier ON earlier.county = y.county AND earlier.drill_year = y.drill_year - 1
"""

WELL_INSIGHTS = f"""
WITH summary AS ({SUMMARY_STATISTICS})
SELECT 1 AS line_no,
       format('Dataset contains {{:,}} groundwater source records', total_records) AS sentence
FROM summary
UNION ALL
SELECT 2, format('Data covers {{}} counties', unique_counties)
FROM summary WHERE unique_counties > 0
UNION ALL
SELECT 3, format('Most common source type: {{}} ({{:,}} records)', label, wells)
FROM ({CATEGORY_SHARES}) WHERE dimension = 'source_type' AND rank = 1
UNION ALL
SELECT 4, printf('Average well depth: %.1f meters', avg_depth_m) FROM summary WHERE avg_depth_m <> 0
UNION ALL
SELECT 5, printf('Average yield: %.1f m³/day', avg_yield_m3_day)
FROM summary WHERE avg_yield_m3_day <> 0
UNION ALL
SELECT 6, format('Depth-Yield correlation: {{}} ({{}})', coalesce(printf('%.3f', r), 'nan'),
                 if(r > 0, 'positive', 'negative'))
FROM (SELECT {correlation("hole_depth_m", "yield_m3_day")} AS r
      FROM well_mart
      WHERE hole_depth_m + yield_m3_day IS NOT NULL
      HAVING count(*) > 10)
"""

EXTRACT_INSIGHTS = f"""
WITH well_mart AS (
    SELECT county, source_type, yield_category, completeness_score AS data_completeness_score,
           if(isfinite(depth_m), depth_m, NULL) AS hole_depth_m,
           if(isfinite(yield_m3_day), yield_m3_day, NULL) AS yield_m3_day
    FROM ({PREPARE_ANALYSIS_FRAME})
)
SELECT * FROM ({WELL_INSIGHTS})
"""
