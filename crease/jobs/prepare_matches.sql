-- prepare_matches: expected result, in DuckDB SQL over the raw tables.
SELECT *, CAST(year(match_date) AS INT) AS year, CAST(month(match_date) AS INT) AS month,
  CAST(day(match_date) AS INT) AS day, CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 AND win_margin < 100 THEN 'Medium' ELSE 'Low' END AS win_margin_category,
  CASE WHEN toss_winner = match_winner THEN 'Yes' ELSE 'No' END AS toss_match_winner
FROM match_info
