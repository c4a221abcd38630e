-- Log-rank test per pair of present stages.
WITH base AS (
  SELECT userid, sum_gamerounds, retention_1, retention_7, version,
         CAST(sum_gamerounds AS DOUBLE) / 14.0 AS sessions_per_day,
         CASE WHEN sum_gamerounds >= 0
              THEN ln(1 + CAST(sum_gamerounds AS DOUBLE)) * (1 + retention_1 + retention_7) END AS progression_proxy
  FROM gate_players),
stats AS (
  SELECT min(sessions_per_day) AS s0, max(sessions_per_day) AS s1,
         min(progression_proxy) AS p0, max(progression_proxy) AS p1,
         quantile_cont(sessions_per_day, [0.2, 0.4, 0.6, 0.8]) AS q
  FROM base),
scored AS (
  SELECT b.*,
         CAST(len(list_filter(list_distinct(st.q),
              lambda e: e > st.s0 AND e < st.s1 AND e < b.sessions_per_day)) AS BIGINT) AS session_frequency_bin,
         least(greatest(
           CAST(0.4 AS DOUBLE) * CASE WHEN st.s1 - st.s0 < 1e-12 THEN 0.0
                                      ELSE (b.sessions_per_day - st.s0) / (st.s1 - st.s0) END
           + CAST(0.3 AS DOUBLE) * b.retention_7
           + CAST(0.3 AS DOUBLE) * CASE WHEN st.p1 - st.p0 < 1e-12 THEN 0.0
                                        ELSE (b.progression_proxy - st.p0) / (st.p1 - st.p0) END,
           0.0), 1.0) AS engagement_score
  FROM base b CROSS JOIN stats st),
features AS (
  SELECT userid, sum_gamerounds, retention_1, retention_7, version, sessions_per_day, session_frequency_bin,
         progression_proxy, engagement_score,
         CASE WHEN sessions_per_day = 0 THEN 'Dormant'
              WHEN engagement_score >= 0.7 AND retention_7 = 1 THEN 'Active'
              WHEN engagement_score >= 0.4 AND retention_1 = 1 AND engagement_score < 0.7 THEN 'Onboarding'
              WHEN engagement_score < 0.5 AND retention_7 = 0 THEN 'At-Risk'
              ELSE 'Variable' END AS lifecycle_stage
  FROM scored),
survival AS (
  SELECT userid, retention_1, retention_7, lifecycle_stage, sessions_per_day, session_frequency_bin,
         CAST(version = 'gate_40' AS BIGINT) AS version_gate_40,
         CAST(CASE WHEN retention_1 = 0 THEN 1 WHEN retention_7 = 0 THEN 3 ELSE 7 END AS BIGINT) AS duration,
         CAST(CASE WHEN retention_1 = 1 AND retention_7 = 1 THEN 0 ELSE 1 END AS BIGINT) AS event
  FROM features),
times AS (SELECT DISTINCT duration AS t FROM survival),
stages AS (SELECT * FROM (VALUES ('Dormant', 1), ('Onboarding', 2), ('Active', 3), ('At-Risk', 4), ('Variable', 5))
           AS v(stage, ord) WHERE stage IN (SELECT lifecycle_stage FROM survival)),
cells AS (SELECT s.stage, s.ord, t.t,
                 (SELECT count(*) FROM survival x WHERE x.lifecycle_stage = s.stage AND x.duration >= t.t) AS n,
                 (SELECT count(*) FROM survival x WHERE x.lifecycle_stage = s.stage AND x.duration = t.t
                     AND x.event = 1) AS d
          FROM stages s CROSS JOIN times t),
pairs AS (SELECT a.stage AS stage_a, b.stage AS stage_b, CAST(a.n AS DOUBLE) AS na, CAST(b.n AS DOUBLE) AS nb,
                 CAST(a.d AS DOUBLE) AS da, CAST(a.d + b.d AS DOUBLE) AS d, CAST(a.n + b.n AS DOUBLE) AS n
          FROM cells a JOIN cells b ON a.t = b.t AND a.ord < b.ord),
agg AS (SELECT stage_a, stage_b,
               sum(CASE WHEN n > 0 THEN da - d * na / n END) AS oe,
               sum(CASE WHEN n > 1 THEN d * (n - d) * na * nb / (n * n * (n - 1)) ELSE 0 END) AS v
        FROM pairs GROUP BY stage_a, stage_b)
SELECT stage_a, stage_b,
       translate(lower(stage_a), '- ', '__') || '_vs_' || translate(lower(stage_b), '- ', '__') AS pair_key,
       CASE WHEN v <> 0 THEN oe * oe / v END AS chi2,
       (CASE WHEN (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) IS NULL THEN NULL WHEN (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) <= 0 THEN 1.0
      WHEN (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) < 2 THEN 1.0 - list_sum(list_transform(range(60),
           lambda n: exp(-(sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) * (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) + (2 * n + 1) * ln(sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) - lgamma(n + 1.5))))
      ELSE exp(-(sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) * (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2))) / (sqrt(pi()) * list_reduce(range(80, 0, -1),
           lambda acc, k: (sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2)) + (k / 2.0) / acc, CAST(sqrt(CASE WHEN v <> 0 THEN oe * oe / v END / 2) AS DOUBLE))) END) AS p_value
FROM agg
