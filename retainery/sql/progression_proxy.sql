-- ln(1 + rounds) weighted by return days.
SELECT userid,
       CASE WHEN sum_gamerounds >= 0
            THEN ln(1 + CAST(sum_gamerounds AS DOUBLE)) * (1 + retention_1 + retention_7) END AS progression_proxy
FROM gate_players
