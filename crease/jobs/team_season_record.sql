-- team_season_record: expected result, in DuckDB SQL over the raw tables.
SELECT team, season_year, COUNT(*) AS played,
  CAST(SUM(CASE WHEN match_winner = team THEN 1 ELSE 0 END) AS BIGINT) AS won,
  CAST(SUM(CASE WHEN match_winner IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_result
FROM (SELECT team1 AS team, season_year, match_winner FROM match_info
      UNION ALL
      SELECT team2 AS team, season_year, match_winner FROM match_info)
GROUP BY team, season_year
