-- veteran_status: expected result, in DuckDB SQL over the raw tables.
SELECT player_match_sk, match_id, player_id, age_as_on_match, CASE WHEN age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status
FROM player_match
