-- Mean return rates per arm label.
SELECT version, count(*) AS n_players,
       avg(CAST(retention_1 AS DOUBLE)) AS retention_1_rate,
       avg(CAST(retention_7 AS DOUBLE)) AS retention_7_rate
FROM gate_players GROUP BY version
