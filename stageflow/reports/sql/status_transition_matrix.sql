-- Moves between consecutive log rows of a project.
WITH entries AS (
    SELECT DISTINCT id, project_id, status, changed_at,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], status) AS stage
    FROM project_status_history
    WHERE project_id IS NOT NULL AND changed_at IS NOT NULL AND stage IS NOT NULL
), moves AS (
    SELECT project_id, status AS from_status, lead(status) OVER log AS to_status,
           lead(stage) OVER log - stage AS distance,
           (epoch_us(lead(changed_at) OVER log) - epoch_us(changed_at)) / 86400e6 AS gap
    FROM entries
    WINDOW log AS (PARTITION BY project_id ORDER BY changed_at, id)
)
SELECT from_status, to_status,
       CASE WHEN distance < 0 THEN 'reversal' WHEN distance = 0 THEN 'repeat' WHEN distance = 1 THEN 'advance'
            ELSE 'skip' END AS move_kind,
       count(*) AS moves, count(DISTINCT project_id) AS projects,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(gap) AS mean_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status, distance
