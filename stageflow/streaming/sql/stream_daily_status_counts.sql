-- Status changes and projects per day, once the whole log has arrived.
SELECT changed_at::DATE AS log_date, status, count(DISTINCT id) AS changes, count(DISTINCT project_id) AS projects
FROM project_status_history
WHERE changed_at IS NOT NULL AND status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
GROUP BY ALL
