"""DuckDB SQL for the indicator mart, growth and correlation queries."""

from cistern.queries.well_analysis_sql import correlation

IS_VALID = "country <> '' AND indicator <> '' AND year IS NOT NULL AND isfinite(value)"

LOAD_INDICATOR_MART = f"""
SELECT country, indicator, year, value, fetched_at, obs_id
FROM indicator_values
WHERE {IS_VALID}
QUALIFY row_number() OVER (
    PARTITION BY country, indicator, year ORDER BY fetched_at DESC, obs_id DESC) = 1
"""

GDP_POPULATION_CORRELATION = f"""
SELECT count(*) AS pairs, count(DISTINCT country) AS countries, {correlation("x", "y")} AS r
FROM (SELECT country, max(value) FILTER (indicator = 'GDP.TOTAL') AS x,
             max(value) FILTER (indicator = 'POP.TOTAL') AS y
      FROM ({LOAD_INDICATOR_MART})
      WHERE year BETWEEN 2015 AND 2023
      GROUP BY country, year)
WHERE x IS NOT NULL AND y IS NOT NULL
"""

INDICATOR_CORRELATION_MATRIX = f"""
WITH mart AS ({LOAD_INDICATOR_MART})
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(*) AS pairs,
       count(DISTINCT country) AS countries, {correlation("a.value", "b.value")} AS r
FROM mart a JOIN mart b USING (country, year)
WHERE a.indicator < b.indicator AND year BETWEEN 2015 AND 2023
GROUP BY ALL
"""

INDICATOR_GROWTH = f"""
WITH mart AS ({LOAD_INDICATOR_MART})
SELECT country, indicator, year, value, previous_value,
       100 * (value - previous_value) / nullif(abs(previous_value), 0) AS growth_pct
FROM mart
LEFT JOIN (SELECT country, indicator, year + 1 AS year, value AS previous_value FROM mart)
    USING (country, indicator, year)
"""
