-- Rows, distinct rows and null values of every table.
WITH all_rows (table_name, cells) AS (
    SELECT 'hackathon', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM hackathon)
    UNION ALL SELECT 'track', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM track)
    UNION ALL SELECT 'participant', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM participant)
    UNION ALL SELECT 'team', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM team)
    UNION ALL SELECT 'team_participant', list_value(*COLUMNS(*))
              FROM (SELECT COLUMNS(*)::TEXT FROM team_participant)
    UNION ALL SELECT 'mentor', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM mentor)
    UNION ALL SELECT 'team_mentor', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM team_mentor)
    UNION ALL SELECT 'project', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM project)
    UNION ALL SELECT 'project_status_history', list_value(*COLUMNS(*))
              FROM (SELECT COLUMNS(*)::TEXT FROM project_status_history)
    UNION ALL SELECT 'judge', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM judge)
    UNION ALL SELECT 'evaluation', list_value(*COLUMNS(*)) FROM (SELECT COLUMNS(*)::TEXT FROM evaluation)
)
SELECT table_name, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT unnest(['hackathon', 'track', 'participant', 'team', 'team_participant', 'mentor', 'team_mentor',
                    'project', 'project_status_history', 'judge', 'evaluation']) AS table_name)
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
