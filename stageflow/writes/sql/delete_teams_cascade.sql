-- The outcome of each requested team deletion and the link rows that go with it.
WITH targets AS (
    SELECT DISTINCT team_id,
           CASE WHEN team_id NOT IN (SELECT id FROM team) THEN 'not_found'
                WHEN team_id IN (SELECT team_id FROM project) THEN 'blocked' ELSE 'deleted' END AS outcome
    FROM write_request
    WHERE kind = 'delete_team' AND team_id IS NOT NULL
)
SELECT *,
       (SELECT count(*) FROM team_participant x WHERE x.team_id = t.team_id AND outcome = 'deleted')
           AS memberships_removed,
       (SELECT count(*) FROM team_mentor x WHERE x.team_id = t.team_id AND outcome = 'deleted') AS assignments_removed
FROM targets t
