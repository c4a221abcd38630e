-- Row count gate of the upload log.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE userid IS NULL AND version IS NULL AND sum_gamerounds IS NULL AND retention_1 IS NULL
                        AND retention_7 IS NULL AND uploaded_at IS NULL) AS n_all_null,
       CAST(100 AS BIGINT) AS min_rows,
       count(*) > 0 AND count(*) FILTER (WHERE userid IS NULL AND version IS NULL AND sum_gamerounds IS NULL
                        AND retention_1 IS NULL AND retention_7 IS NULL AND uploaded_at IS NULL) = 0
       AND count(*) >= 100 AS passed
FROM player_uploads
