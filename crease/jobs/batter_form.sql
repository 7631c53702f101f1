WITH balls AS (
    SELECT DISTINCT ON (match_id, innings_no, over_id, ball_id, ball_ts) *
    FROM ball_by_ball
    ORDER BY feed_ts DESC, COLUMNS(*) DESC NULLS LAST
),
innings AS (
    SELECT match_id, innings_no, striker, min(ball_ts) AS started_at, coalesce(sum(runs_scored), 0)::BIGINT AS runs FROM balls GROUP BY ALL
)
SELECT *, (count(*) OVER before)::INT AS innings_before, avg(runs) OVER before AS form_runs
FROM innings
WINDOW before AS (PARTITION BY striker ORDER BY started_at, match_id, innings_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
