"""DuckDB SQL for profiling staged documents."""

# One row per JSON member of each document, with its raw literal and its value as a string.
JSON_MEMBERS_CTE = r"""
literals AS (
    SELECT ingest_seq, feed, section,
           unnest(regexp_extract_all(document, member, 1)) AS quoted_name,
           unnest(regexp_extract_all(document, member, 2)) AS literal,
           generate_subscripts(regexp_extract_all(document, member), 1) AS field_no
    FROM (
        SELECT *, '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)' AS member
        FROM (SELECT ingest_seq, feed, 'attributes' AS section, attrs AS document FROM well_docs
              UNION ALL
              SELECT ingest_seq, feed, 'geometry', geometry FROM well_docs))
),
members AS (
    SELECT ingest_seq, feed, section, field_no, quoted_name ->> '$' AS field,
           CASE WHEN literal = 'null' THEN 'null'
                WHEN literal LIKE '"%' THEN 'text' ELSE 'number' END AS kind,
           CASE kind WHEN 'text' THEN literal ->> '$' WHEN 'number' THEN literal END AS value,
           CASE kind WHEN 'text' THEN value <> ''
                WHEN 'number' THEN TRY_CAST(literal AS DOUBLE) <> 0 ELSE false END AS truthy
    FROM literals
)"""

PREVIEW_DOCUMENTS = f"""
WITH {JSON_MEMBERS_CTE}
SELECT ingest_seq, field_no::INT AS field_no, field, value
FROM members
WHERE section = 'attributes' AND field_no <= 10
  AND ingest_seq IN (SELECT ingest_seq FROM well_docs ORDER BY 1 LIMIT 3)
"""

FIRST_FIELD_TOP_VALUES = f"""
WITH {JSON_MEMBERS_CTE},
candidates AS (
    SELECT *, list_position(
        ['Well_Type', 'WELL_TYPE', 'WellType', 'TYPE', 'County', 'COUNTY'], field) AS place
    FROM members
    WHERE section = 'attributes' AND kind <> 'null'
)
SELECT row_number() OVER (ORDER BY count(*) DESC, value, kind)::INT AS rank, field, value, kind,
       CASE WHEN truthy THEN left(value, 30) ELSE 'Unknown' END AS label, count(*) AS documents
FROM candidates
WHERE place = (SELECT min(place) FROM candidates)
GROUP BY field, value, kind, truthy
QUALIFY rank <= 10
"""

STAGED_FIELD_PROFILE = f"""
WITH {JSON_MEMBERS_CTE}
SELECT section, field, count(*) AS documents,
       count(*) FILTER (kind = 'null') AS nulls,
       count(*) FILTER (kind = 'text') AS texts,
       count(*) FILTER (kind = 'number') AS numbers,
       count(DISTINCT feed) AS feeds,
       100 * count(value) / (SELECT count(*) FROM well_docs) AS filled_pct
FROM members
GROUP BY section, field
"""

EXACT_FIELD_CARDINALITY = f"""
WITH {JSON_MEMBERS_CTE}
SELECT field, count(*) AS filled, count(DISTINCT value) AS distinct_values
FROM members
WHERE section = 'attributes' AND kind <> 'null'
GROUP BY field
"""
