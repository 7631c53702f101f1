-- win_margin_bands: expected result, in DuckDB SQL over the raw tables.
SELECT match_sk, match_id, win_type, win_margin, CASE WHEN win_margin >= 100 THEN 'High' WHEN win_margin >= 50 AND win_margin < 100 THEN 'Medium' ELSE 'Low' END AS win_margin_category
FROM match_info
