-- Of the players who joined on a date, how many were active again on each later date.
WITH cleaned AS (
  SELECT userid, CAST(floor(epoch(CAST(uploaded_at AS TIMESTAMP)) / 86400) AS BIGINT) AS day, sum_gamerounds, retention_1, retention_7,
         lower(regexp_replace(translate(version, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS arm
  FROM player_uploads
  WHERE userid <> 777000000000001 AND CAST(uploaded_at AS TIMESTAMP) >= TIMESTAMP '2026-03-02'
    AND CAST(uploaded_at AS TIMESTAMP) < TIMESTAMP '2026-03-16'),
active AS (
  SELECT DISTINCT userid, day FROM cleaned
  WHERE arm IN ('gate_30', 'gate_40') AND sum_gamerounds >= 0 AND retention_1 IN (0, 1) AND retention_7 IN (0, 1)),
joined AS (SELECT userid, min(day) AS first_day FROM active GROUP BY userid),
cohorts AS (SELECT first_day, count(*) AS n_players FROM joined GROUP BY first_day),
grid AS (
  SELECT first_day, n_players, unnest(range(0, CAST(floor(epoch(TIMESTAMP '2026-03-16') / 86400) AS BIGINT) - first_day)) AS day_offset
  FROM cohorts),
seen AS (
  SELECT first_day, day - first_day AS day_offset, count(*) AS n_active FROM active JOIN joined USING (userid) GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(first_day AS INTEGER) AS cohort_date, CAST(day_offset AS BIGINT) AS day_offset, n_players,
       coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / n_players AS share
FROM grid LEFT JOIN seen USING (first_day, day_offset)
