-- Registrations in their declared types, with the names of the values that did not fit.
WITH checked AS (
    SELECT DISTINCT *,
           length(full_name) <= 200 AS name_fits, length(email) <= 200 AS email_fits,
           length(university) <= 200 AS university_fits, length(country) <= 100 AS country_fits,
           regexp_full_match(skills, '(?s)\{(("([^"\\]|\\.)*"|[^{},"\\]+)(,("([^"\\]|\\.)*"|[^{},"\\]+))*)?\}')
               AS skills_fit,
           registered_at IS NULL
               OR (regexp_full_match(registered_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                   AND year(try_cast(registered_at AS TIMESTAMP)) >= 1) IS TRUE AS time_fits
    FROM participant
)
SELECT id, hackathon_id,
       if(name_fits, full_name, NULL) AS full_name,
       if(email_fits, email, NULL) AS email,
       CASE WHEN skills_fit
            THEN [if(item[1] = '"', regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g'), nullif(item, 'NULL'))
                  FOR item IN regexp_extract_all(skills, '(?s)"([^"\\]|\\.)*"|[^{},"\\]+')]
       END AS skills,
       if(university_fits, university, NULL) AS university,
       if(country_fits, country, NULL) AS country,
       if(time_fits, try_cast(registered_at AS TIMESTAMP), NULL) AS registered_at,
       list_filter([if(NOT country_fits, 'country', NULL), if(NOT email_fits, 'email', NULL),
                    if(NOT name_fits, 'full_name', NULL), if(NOT time_fits, 'registered_at', NULL),
                    if(NOT skills_fit, 'skills', NULL), if(NOT university_fits, 'university', NULL)],
                   lambda name: name IS NOT NULL) AS bad_columns
FROM checked
