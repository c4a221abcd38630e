-- Two-sided Fisher exact test per outcome over the whole support.
WITH long AS (
  SELECT 'retention_1' AS outcome, version, retention_1 AS y FROM gate_players
  UNION ALL SELECT 'retention_7', version, retention_7 FROM gate_players),
c AS (SELECT outcome,
             count(*) FILTER (WHERE version = 'gate_30' AND y IS NOT NULL) AS nc,
             count(*) FILTER (WHERE version = 'gate_40' AND y IS NOT NULL) AS nt,
             count(*) FILTER (WHERE version = 'gate_30' AND y = 1) AS a,
             count(*) FILTER (WHERE y = 1 AND version IN ('gate_30', 'gate_40')) AS k
      FROM long GROUP BY outcome),
s AS (SELECT outcome, nc, nt, a, k, unnest(range(greatest(0, k - nt), least(nc, k) + 1)) AS x FROM c),
p AS (SELECT outcome, x, a,
             -lgamma(x + 1) - lgamma(nc - x + 1) - lgamma(k - x + 1) - lgamma(nt - k + x + 1) AS lp FROM s),
o AS (SELECT outcome, max(lp) AS top, max(CASE WHEN x = a THEN lp END) AS lp_obs FROM p GROUP BY outcome)
SELECT p.outcome,
       least(1.0, sum(CASE WHEN p.lp <= o.lp_obs + ln(1 + 1e-7) THEN exp(p.lp - o.top) ELSE 0 END)
                  / sum(exp(p.lp - o.top))) AS p_value
FROM p JOIN o USING (outcome) GROUP BY p.outcome
