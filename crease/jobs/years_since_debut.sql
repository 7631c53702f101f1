-- years_since_debut: expected result, in DuckDB SQL over the raw tables.
SELECT player_match_sk, match_id, player_id, season_year,
  CAST(year(current_date) - season_year AS INT) AS years_since_debut
FROM player_match
