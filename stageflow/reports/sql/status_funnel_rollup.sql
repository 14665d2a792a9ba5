-- The five-stage funnel per track, per competition and overall.
WITH projects AS (
    SELECT hackathon_id, track_id,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], current_status) AS stage
    FROM project JOIN team ON team.id = team_id
    WHERE hackathon_id IS NOT NULL AND track_id IS NOT NULL AND stage IS NOT NULL
), grains AS (
    SELECT 'track' AS grain, hackathon_id, track_id, stage FROM projects
    UNION ALL SELECT 'hackathon', hackathon_id, NULL, stage FROM projects
    UNION ALL SELECT 'all', NULL, NULL, stage FROM projects
), counts AS (
    SELECT grain, hackathon_id, track_id, stage_no,
           count(*) FILTER (stage = stage_no) AS total, count(*) FILTER (stage >= stage_no) AS reached
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_no FROM grains)
    GROUP BY ALL
)
SELECT *, reached / nullif(lag(reached) OVER funnel, 0) AS conversion
FROM counts
WINDOW funnel AS (PARTITION BY grain, hackathon_id, track_id ORDER BY stage_no)
