-- Pearson chi-square per outcome, no continuity correction.
WITH long AS (
  SELECT 'retention_1' AS outcome, version, retention_1 AS y FROM gate_players
  UNION ALL SELECT 'retention_7', version, retention_7 FROM gate_players),
c AS (SELECT outcome,
             CAST(count(*) FILTER (WHERE version = 'gate_30' AND y = 1) AS DOUBLE) AS a,
             CAST(count(*) FILTER (WHERE version = 'gate_30' AND y = 0) AS DOUBLE) AS b,
             CAST(count(*) FILTER (WHERE version = 'gate_40' AND y = 1) AS DOUBLE) AS c,
             CAST(count(*) FILTER (WHERE version = 'gate_40' AND y = 0) AS DOUBLE) AS d
      FROM long GROUP BY outcome),
t AS (SELECT outcome, a, b, c, d, a + b + c + d AS n,
             (a + b + c + d) * power(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi2
      FROM c)
SELECT outcome, chi2, (CASE WHEN (sqrt(chi2 / 2)) IS NULL THEN NULL WHEN (sqrt(chi2 / 2)) <= 0 THEN 1.0
      WHEN (sqrt(chi2 / 2)) < 2 THEN 1.0 - list_sum(list_transform(range(60),
           lambda n: exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2)) + (2 * n + 1) * ln(sqrt(chi2 / 2)) - lgamma(n + 1.5))))
      ELSE exp(-(sqrt(chi2 / 2)) * (sqrt(chi2 / 2))) / (sqrt(pi()) * list_reduce(range(80, 0, -1),
           lambda acc, k: (sqrt(chi2 / 2)) + (k / 2.0) / acc, CAST(sqrt(chi2 / 2) AS DOUBLE))) END) AS p_value,
       least((a + b) * (a + c) / n, (a + b) * (b + d) / n, (c + d) * (a + c) / n, (c + d) * (b + d) / n) AS min_expected,
       least((a + b) * (a + c) / n, (a + b) * (b + d) / n, (c + d) * (a + c) / n, (c + d) * (b + d) / n) >= 5 AS valid
FROM t
