-- toss_winner_flag: expected result, in DuckDB SQL over the raw tables.
SELECT match_sk, match_id, toss_winner, match_winner,
  CASE WHEN toss_winner = match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM match_info
