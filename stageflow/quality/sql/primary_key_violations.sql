-- Keys that hold a null or repeat, with the number of different rows among them.
WITH versions (table_name, row_key, has_null, copies) AS (
    SELECT 'hackathon', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM hackathon GROUP BY ALL)
    UNION ALL
    SELECT 'track', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM track GROUP BY ALL)
    UNION ALL
    SELECT 'participant', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM participant GROUP BY ALL)
    UNION ALL
    SELECT 'team', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM team GROUP BY ALL)
    UNION ALL
    SELECT 'team_participant', concat(team_id, '/', participant_id), team_id IS NULL OR participant_id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM team_participant GROUP BY ALL)
    UNION ALL
    SELECT 'mentor', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM mentor GROUP BY ALL)
    UNION ALL
    SELECT 'team_mentor', concat(team_id, '/', mentor_id), team_id IS NULL OR mentor_id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM team_mentor GROUP BY ALL)
    UNION ALL
    SELECT 'project', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM project GROUP BY ALL)
    UNION ALL
    SELECT 'project_status_history', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM project_status_history GROUP BY ALL)
    UNION ALL
    SELECT 'judge', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM judge GROUP BY ALL)
    UNION ALL
    SELECT 'evaluation', id::TEXT, id IS NULL, n
    FROM (SELECT *, count(*) AS n FROM evaluation GROUP BY ALL)
)
SELECT table_name, row_key, if(has_null, 'null', 'repeated') AS problem,
       sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM versions
GROUP BY table_name, row_key, has_null
HAVING has_null OR sum(copies) > 1
