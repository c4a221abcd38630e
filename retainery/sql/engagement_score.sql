-- Engagement score per player.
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
  FROM scored)
SELECT userid, engagement_score FROM features
