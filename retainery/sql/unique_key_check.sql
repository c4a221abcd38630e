-- Player ids carried by more than one upload.
SELECT userid, count(*) AS n_rows, count(*) - 1 AS n_extra FROM player_uploads GROUP BY userid HAVING count(*) > 1
