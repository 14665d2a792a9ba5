-- Rows and lookup keys per clustered table and slice.
WITH statuses (table_name, status, lookup) AS (
    SELECT 'project', current_status, team_id FROM project
    UNION ALL SELECT 'project_status_history', status, project_id FROM project_status_history
), slices (table_name, slice_name, lookup) AS (
    SELECT table_name, if(status IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated'), status, 'other'),
           lookup
    FROM statuses
    UNION ALL SELECT 'participant', 'all', hackathon_id FROM participant
    UNION ALL SELECT 'team', 'all', hackathon_id FROM team
    UNION ALL SELECT 'team_participant', 'all', team_id FROM team_participant
    UNION ALL SELECT 'team_mentor', 'all', mentor_id FROM team_mentor
    UNION ALL SELECT 'evaluation', 'all', project_id FROM evaluation
)
SELECT table_name, slice_name, count(*) AS row_count, count(DISTINCT lookup) AS lookup_keys,
       min(lookup) AS min_key, max(lookup) AS max_key
FROM slices
GROUP BY ALL
