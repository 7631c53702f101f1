-- win_margin_band_counts: expected result, in DuckDB SQL over the raw tables.
SELECT season_year, win_type, CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 AND win_margin < 100 THEN 'Medium' ELSE 'Low' END AS win_margin_category, COUNT(*) AS matches
FROM match_info
GROUP BY 1, 2, 3
