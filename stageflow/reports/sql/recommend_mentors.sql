-- For every team without a mentor, the three available mentors of its competition who share most skills.
WITH items AS (
    SELECT holder, id, unnest(regexp_extract_all(list, '(?s)"([^"\\]|\\.)*"|[^{},"\\]+')) AS item
    FROM (SELECT 'member' AS holder, id, skills AS list FROM participant
          UNION ALL SELECT 'mentor', id, expertise FROM mentor)
    WHERE regexp_full_match(list, '(?s)\{(("([^"\\]|\\.)*"|[^{},"\\]+)(,("([^"\\]|\\.)*"|[^{},"\\]+))*)?\}')
), held AS (
    SELECT DISTINCT holder, id, if(item[1] = '"', regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'), item) AS skill
    FROM items
    WHERE item NOT IN ('NULL', '""')
), pairs AS (
    SELECT DISTINCT team_id, mentor_id FROM team_mentor WHERE team_id IS NOT NULL AND mentor_id IS NOT NULL
), wanted AS (
    SELECT DISTINCT hackathon_id, team_id, skill
    FROM team_participant
    JOIN team ON team.id = team_id
    JOIN held ON holder = 'member' AND held.id = participant_id
    WHERE team_id NOT IN (SELECT team_id FROM pairs)
), offered AS (
    SELECT DISTINCT hackathon_id, mentor_id, skill
    FROM pairs
    JOIN team ON team.id = team_id
    JOIN mentor ON mentor.id = mentor_id
    JOIN held ON holder = 'mentor' AND held.id = mentor_id
    WHERE max_teams > (SELECT count(*) FROM pairs x WHERE x.mentor_id = mentor.id)
)
SELECT team_id, (row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, mentor_id))::INT AS choice_no,
       mentor_id, count(*)::INT AS shared_skills
FROM wanted JOIN offered USING (hackathon_id, skill)
GROUP BY team_id, mentor_id
QUALIFY choice_no <= 3
