-- batting_style: expected result, in DuckDB SQL over the raw tables.
SELECT player_sk, player_id, coalesce(batting_hand, 'unknown') AS batting_hand, CASE WHEN contains(coalesce(batting_hand, 'unknown'), 'left') THEN 'Left-Handed' ELSE 'Right-Handed' END AS batting_style
FROM players
