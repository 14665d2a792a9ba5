-- Rows that name a parent which is not there.
WITH orphans (table_name, column_name, row_key, missing_id) AS (
    SELECT 'track', 'hackathon_id', id::TEXT, hackathon_id
    FROM track WHERE hackathon_id NOT IN (SELECT id FROM hackathon)
    UNION ALL
    SELECT 'participant', 'hackathon_id', id::TEXT, hackathon_id
    FROM participant WHERE hackathon_id NOT IN (SELECT id FROM hackathon)
    UNION ALL
    SELECT 'team', 'hackathon_id', id::TEXT, hackathon_id
    FROM team WHERE hackathon_id NOT IN (SELECT id FROM hackathon)
    UNION ALL
    SELECT 'team', 'track_id', id::TEXT, track_id
    FROM team WHERE track_id NOT IN (SELECT id FROM track)
    UNION ALL
    SELECT 'team_participant', 'team_id', concat(team_id, '/', participant_id), team_id
    FROM team_participant WHERE team_id NOT IN (SELECT id FROM team)
    UNION ALL
    SELECT 'team_participant', 'participant_id', concat(team_id, '/', participant_id), participant_id
    FROM team_participant WHERE participant_id NOT IN (SELECT id FROM participant)
    UNION ALL
    SELECT 'team_mentor', 'team_id', concat(team_id, '/', mentor_id), team_id
    FROM team_mentor WHERE team_id NOT IN (SELECT id FROM team)
    UNION ALL
    SELECT 'team_mentor', 'mentor_id', concat(team_id, '/', mentor_id), mentor_id
    FROM team_mentor WHERE mentor_id NOT IN (SELECT id FROM mentor)
    UNION ALL
    SELECT 'project', 'team_id', id::TEXT, team_id
    FROM project WHERE team_id NOT IN (SELECT id FROM team)
    UNION ALL
    SELECT 'project_status_history', 'project_id', id::TEXT, project_id
    FROM project_status_history WHERE project_id NOT IN (SELECT id FROM project)
    UNION ALL
    SELECT 'evaluation', 'project_id', id::TEXT, project_id
    FROM evaluation WHERE project_id NOT IN (SELECT id FROM project)
    UNION ALL
    SELECT 'evaluation', 'judge_id', id::TEXT, judge_id
    FROM evaluation WHERE judge_id NOT IN (SELECT id FROM judge)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
