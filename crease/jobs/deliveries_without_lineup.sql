-- deliveries_without_lineup: expected result, in DuckDB SQL over the raw tables.
SELECT match_id, role, player_id, COUNT(*) AS deliveries
FROM (SELECT match_id, 'striker' AS role, striker AS player_id FROM ball_by_ball
      UNION ALL
      SELECT match_id, 'bowler' AS role, bowler AS player_id FROM ball_by_ball) d
WHERE NOT EXISTS (SELECT 1 FROM player_match pm WHERE pm.match_id = d.match_id AND pm.player_id = d.player_id)
GROUP BY match_id, role, player_id
