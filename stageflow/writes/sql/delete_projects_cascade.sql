-- The outcome of each requested project deletion and the history rows that go with it.
WITH targets AS (
    SELECT DISTINCT project_id,
           CASE WHEN project_id NOT IN (SELECT id FROM project) THEN 'not_found'
                WHEN project_id IN (SELECT project_id FROM evaluation) THEN 'blocked' ELSE 'deleted' END AS outcome
    FROM write_request
    WHERE kind = 'delete_project' AND project_id IS NOT NULL
)
SELECT *,
       (SELECT count(DISTINCT id) FROM evaluation x WHERE x.project_id = t.project_id AND outcome = 'blocked')
           AS blockers,
       (SELECT count(*) FROM project_status_history x WHERE x.project_id = t.project_id AND outcome = 'deleted')
           AS history_removed
FROM targets t
