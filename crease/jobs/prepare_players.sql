-- prepare_players: expected result, in DuckDB SQL over the raw tables.
SELECT player_sk, player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name, dob,
  coalesce(batting_hand, 'unknown') AS batting_hand, coalesce(bowling_skill, 'unknown') AS bowling_skill, country_name,
  CASE WHEN contains(coalesce(batting_hand, 'unknown'), 'left') THEN 'Left-Handed' ELSE 'Right-Handed' END AS batting_style
FROM players
