-- Delivered projects without a score, queued per competition as of 2025-01-01.
WITH waiting AS (
    SELECT project.id AS project_id, hackathon_id,
           (SELECT max(changed_at) FROM project_status_history x
            WHERE x.project_id = project.id AND status = 'Delivered') AS delivered_at
    FROM project JOIN team ON team.id = team_id
    WHERE current_status = 'Delivered' AND hackathon_id IS NOT NULL
      AND NOT EXISTS (FROM evaluation x WHERE x.project_id = project.id AND score BETWEEN 0 AND 100)
)
SELECT *, (epoch_us(TIMESTAMP '2025-01-01') - epoch_us(delivered_at)) / 86400e6 AS waiting_days,
       row_number() OVER (PARTITION BY hackathon_id ORDER BY delivered_at NULLS LAST, project_id) AS queue_no
FROM waiting
