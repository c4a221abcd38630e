-- Player columns of the upload log with contract types.
SELECT userid, sum_gamerounds, retention_1, retention_7, version FROM player_uploads
