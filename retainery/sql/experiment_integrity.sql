-- The split's checks in order over the upload log.
WITH s AS (SELECT count(*) AS n, count(*) FILTER (WHERE version = 'gate_30') AS nc,
                  count(*) FILTER (WHERE version = 'gate_40') AS nt,
                  count(*) FILTER (WHERE version IS NULL) AS mv, count(*) FILTER (WHERE retention_1 IS NULL) AS m1,
                  count(*) FILTER (WHERE retention_7 IS NULL) AS m7, count(*) FILTER (WHERE userid IS NULL) AS mu,
                  count(DISTINCT version) AS labels,
                  count(DISTINCT version) FILTER (WHERE version IN ('gate_30', 'gate_40')) AS known
           FROM player_uploads),
dup AS (SELECT coalesce(sum(k - 1), 0) AS surplus FROM (SELECT count(*) AS k FROM player_uploads
        WHERE userid IS NOT NULL GROUP BY userid))
SELECT 'arms' AS "check", CAST(1 AS BIGINT) AS check_order, CAST(labels AS DOUBLE) AS value,
       labels = 2 AND known = 2 AS passed FROM s
UNION ALL SELECT 'min_size', 2, CAST(least(nc, nt) AS DOUBLE), least(nc, nt) >= 100 FROM s
UNION ALL SELECT 'ratio', 3, CAST(greatest(nc, nt) AS DOUBLE) / least(nc, nt),
                 CAST(greatest(nc, nt) AS DOUBLE) / least(nc, nt) <= 3 FROM s
UNION ALL SELECT 'missing_version', 4, CAST(mv AS DOUBLE) / n, CAST(mv AS DOUBLE) / n <= 0.05 FROM s
UNION ALL SELECT 'missing_retention_1', 5, CAST(m1 AS DOUBLE) / n, CAST(m1 AS DOUBLE) / n <= 0.05 FROM s
UNION ALL SELECT 'missing_retention_7', 6, CAST(m7 AS DOUBLE) / n, CAST(m7 AS DOUBLE) / n <= 0.05 FROM s
UNION ALL SELECT 'missing_userid', 7, CAST(mu AS DOUBLE) / n, CAST(mu AS DOUBLE) / n <= 0.05 FROM s
UNION ALL SELECT 'duplicates', 8, CAST(surplus AS DOUBLE), surplus = 0 FROM dup
