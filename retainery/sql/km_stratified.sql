-- Kaplan-Meier curves per stage with log-log bands.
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
life AS (SELECT lifecycle_stage, duration AS time_days, count(*) AS n_rows, count(*) FILTER (WHERE event = 1) AS d
         FROM survival GROUP BY 1, 2),
risk AS (SELECT *, sum(n_rows) OVER (PARTITION BY lifecycle_stage ORDER BY time_days DESC) AS n FROM life),
curve AS (SELECT lifecycle_stage, time_days,
                 product(1.0 - CAST(d AS DOUBLE) / n) OVER w AS s,
                 sum(CASE WHEN n > d THEN CAST(d AS DOUBLE) / (n * (n - d)) END) OVER w AS v,
                 sum(n_rows) OVER (PARTITION BY lifecycle_stage) AS n_players,
                 sum(d) OVER (PARTITION BY lifecycle_stage) AS n_events
          FROM risk WINDOW w AS (PARTITION BY lifecycle_stage ORDER BY time_days)),
band AS (SELECT *, power(s, exp(1.959963984540054 * sqrt(v) / ln(s))) AS a,
                   power(s, exp(-1.959963984540054 * sqrt(v) / ln(s))) AS b
         FROM curve WHERE s > 0 AND s < 1)
SELECT time_days, s AS survival_prob, lifecycle_stage,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE (SELECT least(a, b) FROM band x
            WHERE x.lifecycle_stage = c.lifecycle_stage AND x.time_days = c.time_days) END AS ci_lower,
       CASE WHEN s >= 1 THEN 1.0 WHEN s <= 0 THEN 0.0 ELSE (SELECT greatest(a, b) FROM band x
            WHERE x.lifecycle_stage = c.lifecycle_stage AND x.time_days = c.time_days) END AS ci_upper,
       CAST(n_players AS BIGINT) AS n_players, CAST(n_events AS BIGINT) AS n_events
FROM curve c
UNION ALL
SELECT CAST(0 AS BIGINT), 1.0, lifecycle_stage, 1.0, 1.0, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE event = 1) AS BIGINT)
FROM survival GROUP BY lifecycle_stage
