-- player_of_match_awards: expected result, in DuckDB SQL over the raw tables.
SELECT manofmach, COUNT(*) AS awards
FROM match_info
WHERE manofmach IS NOT NULL
GROUP BY manofmach
