-- Duplicate rows, rows with a null, null cells and completeness of the upload log.
WITH g AS (SELECT count(*) AS cnt,
                  CAST(userid IS NULL AS INT) + CAST(version IS NULL AS INT) + CAST(sum_gamerounds IS NULL AS INT)
                  + CAST(retention_1 IS NULL AS INT) + CAST(retention_7 IS NULL AS INT)
                  + CAST(uploaded_at IS NULL AS INT) AS nulls
           FROM player_uploads
           GROUP BY userid, version, sum_gamerounds, retention_1, retention_7, uploaded_at),
s AS (SELECT CAST(sum(cnt) AS BIGINT) AS n_rows, CAST(sum(cnt) - count(*) AS BIGINT) AS duplicate_rows,
             CAST(sum(CASE WHEN nulls > 0 THEN cnt ELSE 0 END) AS BIGINT) AS rows_with_null,
             CAST(sum(cnt * nulls) AS BIGINT) AS null_cells FROM g)
SELECT n_rows, duplicate_rows, rows_with_null, null_cells, 1.0 - null_cells / (n_rows * 6.0) AS quality_score,
       CASE WHEN null_cells > 0 OR duplicate_rows > 0 THEN 'WARNING' ELSE 'PASS' END AS status
FROM s
