-- The funnel at the end of each date in the log.
WITH entries AS (
    SELECT DISTINCT id, project_id, status, changed_at,
           list_position(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'], status) AS stage
    FROM project_status_history
    WHERE project_id IS NOT NULL AND changed_at IS NOT NULL AND stage IS NOT NULL
), spans AS (
    SELECT status, changed_at::DATE AS first_day,
           (lead(changed_at) OVER (PARTITION BY project_id ORDER BY changed_at, id))::DATE AS replaced_on
    FROM entries
), grid AS (
    SELECT log_date, unnest(['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated']) AS status
    FROM (SELECT DISTINCT first_day AS log_date FROM spans)
)
SELECT log_date, grid.status,
       count(first_day) FILTER (replaced_on IS NULL OR replaced_on > log_date) AS projects,
       count(*) FILTER (first_day = log_date) AS logged
FROM grid LEFT JOIN spans ON spans.status = grid.status AND first_day <= log_date
GROUP BY log_date, grid.status
