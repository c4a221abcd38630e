-- Headline figures of the player export.
SELECT count(*) AS n_players,
       CAST(coalesce(sum(sum_gamerounds), 0) AS BIGINT) AS total_rounds,
       count(*) FILTER (WHERE version = 'gate_30') AS n_gate_30,
       count(*) FILTER (WHERE version = 'gate_40') AS n_gate_40,
       avg(CAST(retention_1 AS DOUBLE)) AS retention_1_rate,
       avg(CAST(retention_7 AS DOUBLE)) AS retention_7_rate
FROM gate_players
