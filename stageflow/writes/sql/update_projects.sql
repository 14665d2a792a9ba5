-- Every project after its valid updates.
WITH valid AS (
    SELECT request.*, current_status
    FROM write_request request JOIN project ON project.id = project_id
    WHERE kind = 'update_project' AND coalesce(length(request.title), 0) <= 300
      AND coalesce(status, 'Idea') IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
), changes AS (
    SELECT *, coalesce(lag(status) OVER (PARTITION BY project_id ORDER BY seq), current_status) AS previous_status
    FROM valid
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM previous_status
)
SELECT project.id AS project_id,
       coalesce(arg_max(valid.title, seq), project.title) AS title,
       coalesce(arg_max(status, seq), project.current_status) AS current_status,
       count(seq) AS updates,
       count(*) FILTER (seq IN (SELECT seq FROM changes)) AS status_changes,
       arg_max(coalesce(requested_at, TIMESTAMP '2025-04-01'), seq) AS updated_at
FROM project LEFT JOIN valid ON valid.project_id = project.id
GROUP BY project.id, project.title, project.current_status
