-- Rows that share a value declared unique.
WITH unique_values (table_name, row_id, unique_value) AS (
    SELECT 'hackathon', id, name FROM hackathon
    UNION ALL SELECT 'track', id, hackathon_id || '/' || name FROM track
    UNION ALL SELECT 'participant', id, hackathon_id || '/' || email FROM participant
    UNION ALL SELECT 'team', id, hackathon_id || '/' || name FROM team
    UNION ALL SELECT 'mentor', id, email FROM mentor
    UNION ALL SELECT 'project', id, team_id::TEXT FROM project
    UNION ALL SELECT 'judge', id, email FROM judge
    UNION ALL SELECT 'evaluation', id, project_id || '/' || judge_id FROM evaluation
)
SELECT DISTINCT table_name, row_id, min(row_id) OVER same AS first_id, count(*) OVER same AS group_rows,
       count(DISTINCT row_id) OVER same AS group_ids
FROM unique_values
WHERE unique_value IS NOT NULL
WINDOW same AS (PARTITION BY table_name, unique_value)
QUALIFY group_rows > 1
