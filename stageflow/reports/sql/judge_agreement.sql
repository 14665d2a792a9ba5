-- Each judge's final scores against the mean of the other judges of the same projects.
WITH final_scores AS (
    SELECT project_id, judge_id, score
    FROM evaluation
    WHERE project_id IS NOT NULL AND judge_id IS NOT NULL AND score BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY project_id, judge_id ORDER BY id DESC) = 1
), compared AS (
    SELECT own.judge_id, own.project_id, own.score,
           count(other.score) AS peers, sum(own.score - other.score) AS differences
    FROM final_scores own
    LEFT JOIN final_scores other ON other.project_id = own.project_id AND other.judge_id != own.judge_id
    GROUP BY ALL
)
SELECT judge_id, count(*) AS evaluations, avg(score)::DOUBLE AS mean_score, count(differences) AS compared,
       count(*) FILTER (differences > 0) AS above, count(*) FILTER (differences < 0) AS below,
       avg(abs(differences)::DOUBLE / peers) AS mean_abs_gap
FROM compared
GROUP BY judge_id
