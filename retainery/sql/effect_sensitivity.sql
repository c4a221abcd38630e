-- The effect per outcome under six assumptions about missing outcomes and extreme players.
WITH cleaned AS (
  SELECT userid, CAST(uploaded_at AS TIMESTAMP) AS t,
         CASE WHEN sum_gamerounds >= 0 THEN sum_gamerounds END AS rounds,
         CASE WHEN retention_1 IN (0, 1) THEN retention_1 END AS r1, CASE WHEN retention_7 IN (0, 1) THEN retention_7 END AS r7,
         lower(regexp_replace(translate(version, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS arm
  FROM player_uploads
  WHERE userid <> 777000000000001 AND CAST(uploaded_at AS TIMESTAMP) >= TIMESTAMP '2026-03-02'
    AND CAST(uploaded_at AS TIMESTAMP) < TIMESTAMP '2026-03-16'),
players AS (
  SELECT * FROM cleaned WHERE arm IN ('gate_30', 'gate_40')
  QUALIFY row_number() OVER (PARTITION BY userid ORDER BY t DESC, rounds DESC NULLS LAST, r7 DESC NULLS LAST, r1 DESC NULLS LAST,
                             arm DESC) = 1),
highest AS (SELECT quantile_cont(CAST(rounds AS DOUBLE), 0.99) AS h FROM players),
outcomes AS (
  SELECT 'retention_1' AS outcome, arm = 'gate_40' AS treated, rounds, r1 AS y FROM players
  UNION ALL SELECT 'retention_7', arm = 'gate_40', rounds, r7 FROM players),
scenarios AS (
  SELECT outcome, 'observed' AS scenario, treated, y FROM outcomes
  UNION ALL SELECT outcome, 'missing_lost', treated, coalesce(y, 0) FROM outcomes
  UNION ALL SELECT outcome, 'missing_kept', treated, coalesce(y, 1) FROM outcomes
  UNION ALL SELECT outcome, 'against_treatment', treated, coalesce(y, CASE WHEN treated THEN 0 ELSE 1 END) FROM outcomes
  UNION ALL SELECT outcome, 'for_treatment', treated, coalesce(y, CASE WHEN treated THEN 1 ELSE 0 END) FROM outcomes
  UNION ALL SELECT outcome, 'no_outliers', treated, y FROM outcomes, highest WHERE rounds <= h),
rates AS (
  SELECT outcome, scenario, count(y) AS n_players, avg(y) FILTER (treated) AS t, avg(y) FILTER (NOT treated) AS c,
         count(y) FILTER (treated) AS nt, count(y) FILTER (NOT treated) AS nc
  FROM scenarios GROUP BY outcome, scenario)
SELECT outcome, scenario, n_players, t - c AS lift,
       t - c - 1.959963984540054 * sqrt(t * (1 - t) / nt + c * (1 - c) / nc) AS ci_lower,
       t - c + 1.959963984540054 * sqrt(t * (1 - t) / nt + c * (1 - c) / nc) AS ci_upper
FROM rates
