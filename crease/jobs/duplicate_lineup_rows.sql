-- duplicate_lineup_rows: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, player_id, COUNT(*) AS rows
FROM player_match
GROUP BY match_id, player_id
HAVING COUNT(*) > 1
