-- Every scored project's rank in its track, its competition and overall.
WITH final_scores AS (
    SELECT project_id, judge_id, score
    FROM evaluation
    WHERE project_id IS NOT NULL AND judge_id IS NOT NULL AND score BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY project_id, judge_id ORDER BY id DESC) = 1
), scored AS (
    SELECT project_id, hackathon_id, track_id, count(*) AS judges, avg(score)::DOUBLE AS mean_score,
           sum((score * 100)::HUGEINT) * 1e20::HUGEINT // count(*) AS exact_mean
    FROM final_scores
    JOIN project ON project.id = project_id
    JOIN team ON team.id = team_id
    WHERE hackathon_id IS NOT NULL AND track_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (exact_mean),
       rank() OVER (PARTITION BY track_id ORDER BY exact_mean DESC) AS track_rank,
       rank() OVER (PARTITION BY hackathon_id ORDER BY exact_mean DESC) AS hackathon_rank,
       rank() OVER (ORDER BY exact_mean DESC) AS overall_rank
FROM scored
