-- Session rate capped at 20 in 50 equal-width bins, with the uncapped median.
WITH d AS (SELECT CAST(sum_gamerounds AS DOUBLE) / 14.0 AS s FROM gate_players),
c AS (SELECT least(s, 20.0) AS x FROM d),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM c),
counts AS (SELECT CAST(least(floor((x - lo) / w), 49) AS BIGINT) AS bin, count(*) AS n FROM c CROSS JOIN b GROUP BY 1),
grid AS (SELECT range AS bin FROM range(50))
SELECT g.bin, lo + g.bin * w AS lo, lo + (g.bin + 1) * w AS hi, coalesce(n, 0) AS n_players,
       (SELECT median(s) FROM d) AS median_uncapped
FROM grid g CROSS JOIN b LEFT JOIN counts USING (bin)
