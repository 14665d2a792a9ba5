-- Missing values in required columns.
WITH cells (table_name, row_key, column_name, missing) AS (
    FROM (SELECT 'hackathon' AS t, id::TEXT AS k,
                 COLUMNS('^(name|edition|start_date|end_date|max_team_size)$') IS NULL FROM hackathon)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'track' AS t, id::TEXT AS k,
                 COLUMNS('^(hackathon_id|name)$') IS NULL FROM track)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'participant' AS t, id::TEXT AS k,
                 COLUMNS('^(hackathon_id|full_name|email)$') IS NULL FROM participant)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'team' AS t, id::TEXT AS k,
                 COLUMNS('^(hackathon_id|track_id|name)$') IS NULL FROM team)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'team_participant' AS t, concat(team_id, '/', participant_id) AS k,
                 COLUMNS('^(team_id|participant_id)$') IS NULL FROM team_participant)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'mentor' AS t, id::TEXT AS k,
                 COLUMNS('^(full_name|email|max_teams)$') IS NULL FROM mentor)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'team_mentor' AS t, concat(team_id, '/', mentor_id) AS k,
                 COLUMNS('^(team_id|mentor_id)$') IS NULL FROM team_mentor)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'project' AS t, id::TEXT AS k,
                 COLUMNS('^(team_id|title|current_status)$') IS NULL FROM project)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'project_status_history' AS t, id::TEXT AS k,
                 COLUMNS('^(project_id|status|changed_at)$') IS NULL FROM project_status_history)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'judge' AS t, id::TEXT AS k,
                 COLUMNS('^(full_name|email)$') IS NULL FROM judge)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
    UNION ALL
    FROM (SELECT 'evaluation' AS t, id::TEXT AS k,
                 COLUMNS('^(project_id|judge_id|score)$') IS NULL FROM evaluation)
    UNPIVOT (missing FOR c IN (COLUMNS(* EXCLUDE (t, k))))
)
SELECT table_name, column_name, row_key, count(*) AS row_count FROM cells WHERE missing GROUP BY ALL
