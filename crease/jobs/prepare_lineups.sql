-- prepare_lineups: expected result, in DuckDB SQL over the raw tables.
SELECT *, CASE WHEN age_as_on_match >= 35 THEN 'Veteran' ELSE 'Non-Veteran' END AS veteran_status,
  CAST(year(current_date) - season_year AS INT) AS years_since_debut
FROM player_match
