-- head_to_head_results: expected result, in DuckDB SQL over the raw tables.
SELECT team_a, team_b, COUNT(*) AS matches,
  CAST(SUM(CASE WHEN match_winner = team_a THEN 1 ELSE 0 END) AS BIGINT) AS team_a_wins,
  CAST(SUM(CASE WHEN match_winner = team_b THEN 1 ELSE 0 END) AS BIGINT) AS team_b_wins,
  CAST(SUM(CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_result
FROM (SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_winner FROM match_info)
GROUP BY team_a, team_b
