WITH per_spelling AS (
  SELECT
    neighborhood_district,
    CAST(count(*) AS BIGINT) AS rows,
    lower(regexp_replace(regexp_replace(neighborhood_district, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name
  FROM incidents_current
  WHERE neighborhood_district IS NOT NULL
  GROUP BY neighborhood_district
),
counted AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY normalized_name) AS BIGINT) AS spellings FROM per_spelling
)
SELECT normalized_name, neighborhood_district, rows, spellings
FROM counted
WHERE spellings > 1
