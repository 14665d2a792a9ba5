-- Evaluations whose judge has the email of one of the team's mentors or members.
WITH people AS (
    SELECT relation, id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS person
    FROM (SELECT 'judge' AS relation, id, email FROM judge
          UNION ALL SELECT 'mentor', id, email FROM mentor
          UNION ALL SELECT 'member', id, email FROM participant)
), insiders AS (
    SELECT 'mentor' AS relation, mentor_id AS id, team_id FROM team_mentor
    UNION ALL SELECT 'member', participant_id, team_id FROM team_participant
)
SELECT evaluation.id AS evaluation_id, insiders.relation, judge_id, project_id, min(insiders.id) AS person_id
FROM evaluation
JOIN people judges ON judges.relation = 'judge' AND judges.id = judge_id
JOIN project ON project.id = project_id
JOIN insiders ON insiders.team_id = project.team_id
JOIN people same ON same.relation = insiders.relation AND same.id = insiders.id AND same.person = judges.person
GROUP BY ALL
