-- Per track name and skill: members and teams that have it, and those teams whose mentor has it too.
WITH items AS (
    SELECT holder, id, unnest(regexp_extract_all(list, '(?s)"([^"\\]|\\.)*"|[^{},"\\]+')) AS item
    FROM (SELECT 'member' AS holder, id, skills AS list FROM participant
          UNION ALL SELECT 'mentor', id, expertise FROM mentor)
    WHERE regexp_full_match(list, '(?s)\{(("([^"\\]|\\.)*"|[^{},"\\]+)(,("([^"\\]|\\.)*"|[^{},"\\]+))*)?\}')
), held AS (
    SELECT DISTINCT holder, id, if(item[1] = '"', regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'), item) AS skill
    FROM items
    WHERE item NOT IN ('NULL', '""')
), coached AS (
    SELECT DISTINCT team_id, skill FROM team_mentor JOIN held ON holder = 'mentor' AND held.id = mentor_id
)
SELECT track.name AS track_name, held.skill, count(DISTINCT participant_id) AS participants,
       count(DISTINCT team.id) AS teams, count(DISTINCT coached.team_id) AS covered_teams
FROM team_participant
JOIN team ON team.id = team_participant.team_id
JOIN track ON track.id = track_id AND track.name IS NOT NULL
JOIN held ON holder = 'member' AND held.id = participant_id
LEFT JOIN coached ON coached.team_id = team.id AND coached.skill = held.skill
GROUP BY ALL
