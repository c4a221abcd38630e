-- Overall effect per outcome, rounded half to even.
WITH long AS (
  SELECT 'retention_1' AS outcome, version, retention_1 AS y FROM gate_players
  UNION ALL SELECT 'retention_7', version, retention_7 FROM gate_players),
c AS (SELECT outcome,
             count(y) FILTER (WHERE version = 'gate_30') AS n_control,
             count(y) FILTER (WHERE version = 'gate_40') AS n_treatment,
             CAST(sum(y) FILTER (WHERE version = 'gate_30') AS DOUBLE) AS s_c,
             CAST(sum(y) FILTER (WHERE version = 'gate_40') AS DOUBLE) AS s_t
      FROM long GROUP BY outcome),
r AS (SELECT *, s_c / n_control AS pc, s_t / n_treatment AS pt FROM c),
e AS (SELECT *, pt - pc AS lift, sqrt(pc * (1 - pc) / n_control + pt * (1 - pt) / n_treatment) AS se FROM r)
SELECT outcome, n_control, n_treatment, round_even(pc, 6) AS rate_control, round_even(pt, 6) AS rate_treatment,
       round_even(lift, 6) AS lift, round_even(CASE WHEN pc <> 0 THEN lift / pc END, 6) AS relative_lift,
       round_even(se, 6) AS se, round_even(lift - 1.959963984540054 * se, 6) AS ci_lower,
       round_even(lift + 1.959963984540054 * se, 6) AS ci_upper,
       round_even(2 * (asin(sqrt(pt)) - asin(sqrt(pc))), 4) AS cohens_h
FROM e
