-- Bounds of rounds, session rate and progression.
WITH d AS (SELECT CAST(sum_gamerounds AS DOUBLE) AS r, CAST(sum_gamerounds AS DOUBLE) / 14.0 AS s,
                  CASE WHEN sum_gamerounds >= 0
                       THEN ln(1 + CAST(sum_gamerounds AS DOUBLE)) * (1 + retention_1 + retention_7) END AS p
           FROM player_uploads)
SELECT 'sum_gamerounds' AS column_name, count(*) FILTER (WHERE r < 0) AS n_bad, min(r) AS min_value,
       max(r) AS max_value, count(*) FILTER (WHERE r < 0) = 0 AS passed FROM d
UNION ALL SELECT 'sessions_per_day', count(*) FILTER (WHERE s < 0), min(s), max(s), count(*) FILTER (WHERE s < 0) = 0 FROM d
UNION ALL SELECT 'progression_proxy', count(*) FILTER (WHERE p < 0), min(p), max(p), count(*) FILTER (WHERE p < 0) = 0 FROM d
