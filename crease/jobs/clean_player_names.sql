-- clean_player_names: expected result, in DuckDB SQL over the raw tables.
SELECT player_sk, player_id, lower(regexp_replace(player_name, '[^a-zA-Z0-9 ]', '', 'g')) AS player_name
FROM players
