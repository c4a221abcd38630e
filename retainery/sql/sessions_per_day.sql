-- Rounds per day of the 14-day window.
SELECT userid, CAST(sum_gamerounds AS DOUBLE) / 14.0 AS sessions_per_day FROM gate_players
