-- Min-max scaling of three columns over the whole table (constant columns give 0).
WITH s AS (SELECT min(sum_gamerounds) a0, max(sum_gamerounds) a1, min(retention_1) b0, max(retention_1) b1,
                  min(retention_7) c0, max(retention_7) c1 FROM gate_players)
SELECT userid,
       CASE WHEN a1 - a0 < 1e-12 THEN 0.0 ELSE CAST(sum_gamerounds - a0 AS DOUBLE) / (a1 - a0) END AS sum_gamerounds,
       CASE WHEN b1 - b0 < 1e-12 THEN 0.0 ELSE CAST(retention_1 - b0 AS DOUBLE) / (b1 - b0) END AS retention_1,
       CASE WHEN c1 - c0 < 1e-12 THEN 0.0 ELSE CAST(retention_7 - c0 AS DOUBLE) / (c1 - c0) END AS retention_7
FROM gate_players CROSS JOIN s
