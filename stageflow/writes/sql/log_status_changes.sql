-- One audit row per update that changes a project's status.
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
SELECT (SELECT coalesce(max(id), 0) FROM project_status_history) + row_number() OVER (ORDER BY seq) AS id,
       seq, project_id, previous_status, status,
       coalesce(requested_at, TIMESTAMP '2025-04-01') AS changed_at, actor AS changed_by
FROM changes
