-- toss_decision_outcomes: expected result, in DuckDB SQL over the raw tables.
SELECT toss_name, COUNT(*) AS matches,
  CAST(SUM(CASE WHEN toss_winner = match_winner THEN 1 ELSE 0 END) AS BIGINT) AS toss_winner_won
FROM match_info
WHERE toss_name IS NOT NULL
GROUP BY toss_name
