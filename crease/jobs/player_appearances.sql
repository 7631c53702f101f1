-- player_appearances: expected result, in DuckDB SQL over the raw tables.
SELECT player_id, COUNT(DISTINCT match_id) AS matches, MIN(season_year) AS first_season,
  MAX(season_year) AS last_season
FROM player_match
WHERE player_id IS NOT NULL
GROUP BY player_id
