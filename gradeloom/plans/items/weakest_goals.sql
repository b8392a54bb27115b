SELECT candidate_id,
       row_number() OVER (
           PARTITION BY candidate_id ORDER BY round(pct, 9), learning_goal
       ) AS position,
       learning_goal, n_exams, n_responses, pct
FROM (
    SELECT candidate_id, learning_goal, count(DISTINCT exam_id) AS n_exams, count(*) AS n_responses,
           sum(earned)::DOUBLE / nullif(sum(possible), 0)::DOUBLE AS pct
    FROM answer
    GROUP BY candidate_id, learning_goal
)
WHERE learning_goal IS NOT NULL AND pct IS NOT NULL
QUALIFY position <= 3
