-- Skill and expertise text as arrays, and written again with uniform quoting.
WITH texts (table_name, id, list) AS (
    SELECT 'participant', id, skills FROM participant
    UNION SELECT 'mentor', id, expertise FROM mentor
    UNION SELECT 'judge', id, expertise FROM judge
), decoded AS (
    SELECT *,
           CASE WHEN regexp_full_match(list, '(?s)\{(("([^"\\]|\\.)*"|[^{},"\\]+)(,("([^"\\]|\\.)*"|[^{},"\\]+))*)?\}')
                THEN [if(item[1] = '"', regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'), nullif(item, 'NULL'))
                      FOR item IN regexp_extract_all(list, '(?s)"([^"\\]|\\.)*"|[^{},"\\]+')]
           END AS skill_list
    FROM texts
), quoted AS (
    SELECT *, [coalesce('"' || replace(replace(item, '\', '\\'), '"', '\"') || '"', 'NULL')
               FOR item IN skill_list] AS items
    FROM decoded
)
SELECT table_name, id, skill_list,
       if(items IS NULL, NULL, concat('{', array_to_string(items, ','), '}')) AS encoded,
       list IS NOT NULL AND skill_list IS NULL AS malformed
FROM quoted
