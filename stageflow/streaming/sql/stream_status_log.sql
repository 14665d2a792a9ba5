-- The logged creations and status changes, once all requests have arrived.
WITH sound AS (
    SELECT * FROM write_request
    WHERE coalesce(length(title), 0) <= 300
      AND coalesce(status, 'Idea') IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
)
SELECT seq, project_id, NULL::BIGINT AS new_for_team_id,
       coalesce(lag(status) OVER (PARTITION BY project_id ORDER BY seq), current_status) AS previous_status,
       status, actor AS changed_by
FROM sound JOIN project ON project.id = project_id
WHERE kind = 'update_project' AND status IS NOT NULL
QUALIFY status IS DISTINCT FROM previous_status
UNION ALL
SELECT seq, NULL, team_id, NULL, coalesce(status, 'Idea'), actor
FROM sound
WHERE kind = 'create_project' AND title IS NOT NULL
  AND team_id IN (SELECT id FROM team EXCEPT SELECT team_id FROM project)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY seq) = 1
