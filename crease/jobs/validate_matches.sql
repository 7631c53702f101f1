-- validate_matches: expected result, in DuckDB SQL over the raw tables.
SELECT match_sk, match_id, reason FROM (
  SELECT *,
    CASE
      WHEN toss_winner IS NULL OR NOT (coalesce(toss_winner = team1, false) OR coalesce(toss_winner = team2, false)) THEN 'bad_toss_winner'
      WHEN match_winner IS NOT NULL AND NOT (coalesce(match_winner = team1, false) OR coalesce(match_winner = team2, false)) THEN 'bad_match_winner'
    END AS reason
  FROM match_info)
WHERE reason IS NOT NULL
