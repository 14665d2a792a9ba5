-- Values that their declared column type cannot hold.
WITH lengths (table_name, column_name, row_key, broken) AS (
    SELECT 'hackathon', 'name', id::TEXT, length(name) > 200 FROM hackathon
    UNION ALL SELECT 'hackathon', 'location', id::TEXT, length(location) > 200 FROM hackathon
    UNION ALL SELECT 'track', 'name', id::TEXT, length(name) > 100 FROM track
    UNION ALL SELECT 'participant', 'full_name', id::TEXT, length(full_name) > 200 FROM participant
    UNION ALL SELECT 'participant', 'email', id::TEXT, length(email) > 200 FROM participant
    UNION ALL SELECT 'participant', 'university', id::TEXT, length(university) > 200 FROM participant
    UNION ALL SELECT 'participant', 'country', id::TEXT, length(country) > 100 FROM participant
    UNION ALL SELECT 'team', 'name', id::TEXT, length(name) > 200 FROM team
    UNION ALL SELECT 'team_participant', 'role', concat(team_id, '/', participant_id), length(role) > 50
              FROM team_participant
    UNION ALL SELECT 'mentor', 'full_name', id::TEXT, length(full_name) > 200 FROM mentor
    UNION ALL SELECT 'mentor', 'email', id::TEXT, length(email) > 200 FROM mentor
    UNION ALL SELECT 'mentor', 'company', id::TEXT, length(company) > 200 FROM mentor
    UNION ALL SELECT 'project', 'title', id::TEXT, length(title) > 300 FROM project
    UNION ALL SELECT 'project', 'repo_url', id::TEXT, length(repo_url) > 500 FROM project
    UNION ALL SELECT 'project_status_history', 'changed_by', id::TEXT, length(changed_by) > 200
              FROM project_status_history
    UNION ALL SELECT 'judge', 'full_name', id::TEXT, length(full_name) > 200 FROM judge
    UNION ALL SELECT 'judge', 'email', id::TEXT, length(email) > 200 FROM judge
), labels (table_name, column_name, row_key, given) AS (
    SELECT 'project', 'current_status', id::TEXT, current_status FROM project
    UNION ALL SELECT 'project_status_history', 'status', id::TEXT, status FROM project_status_history
), lists (table_name, column_name, row_key, given) AS (
    SELECT 'participant', 'skills', id::TEXT, skills FROM participant
    UNION ALL SELECT 'mentor', 'expertise', id::TEXT, expertise FROM mentor
    UNION ALL SELECT 'judge', 'expertise', id::TEXT, expertise FROM judge
), problems AS (
    SELECT table_name, column_name, row_key, 'too_long' AS problem FROM lengths WHERE broken
    UNION ALL
    SELECT table_name, column_name, row_key, 'bad_label' FROM labels
    WHERE given NOT IN ('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')
    UNION ALL
    SELECT table_name, column_name, row_key, 'bad_list' FROM lists
    WHERE NOT regexp_full_match(given, '(?s)\{(("([^"\\]|\\.)*"|[^{},"\\]+)(,("([^"\\]|\\.)*"|[^{},"\\]+))*)?\}')
    UNION ALL
    SELECT 'participant', 'registered_at', id::TEXT, 'bad_time' FROM participant
    WHERE registered_at IS NOT NULL
      AND (regexp_full_match(registered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
           AND year(try_cast(registered_at AS TIMESTAMP)) >= 1) IS NOT TRUE
    UNION ALL
    SELECT 'evaluation', 'score', id::TEXT, 'overflow' FROM evaluation WHERE abs(score) >= 100
)
SELECT *, count(*) AS row_count FROM problems GROUP BY ALL
