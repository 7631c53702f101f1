-- fill_unknown_skills: expected result, in DuckDB SQL over the raw tables.
SELECT player_sk, player_id, coalesce(batting_hand, 'unknown') AS batting_hand,
  coalesce(bowling_skill, 'unknown') AS bowling_skill
FROM players
