-- Mean and median days of each lifecycle step per competition, counting every project once.
WITH entered AS (
    SELECT hackathon_id, project_id, status, epoch_us(min(changed_at)) AS micros,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], status) AS stage
    FROM project_status_history
    JOIN project ON project.id = project_id
    JOIN team ON team.id = team_id
    WHERE hackathon_id IS NOT NULL
    GROUP BY hackathon_id, project_id, status
), gaps AS (
    SELECT a.hackathon_id, a.stage, a.status AS from_status, b.status AS to_status, b.micros - a.micros AS gap
    FROM entered a JOIN entered b ON b.project_id = a.project_id AND b.stage = a.stage + 1 AND b.micros > a.micros
)
SELECT hackathon_id, from_status, to_status, count(*) AS projects,
       avg(gap) / 86400e6 AS mean_days, median(gap::DOUBLE) / 86400e6 AS median_days,
       row_number() OVER (PARTITION BY hackathon_id
                          ORDER BY sum(gap) * 1e15::HUGEINT // count(*) DESC, stage) = 1 AS slowest
FROM gaps
GROUP BY hackathon_id, stage, from_status, to_status
