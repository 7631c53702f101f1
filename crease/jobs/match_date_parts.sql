-- match_date_parts: expected result, in DuckDB SQL over the raw tables.
SELECT match_sk, match_id, match_date, CAST(year(match_date) AS INT) AS year,
  CAST(month(match_date) AS INT) AS month, CAST(day(match_date) AS INT) AS day
FROM match_info
