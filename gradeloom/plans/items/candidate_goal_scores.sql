SELECT exam_id, candidate_id, learning_goal, count(DISTINCT item_id) AS n_items,
       sum(earned)::DOUBLE / nullif(sum(possible), 0)::DOUBLE AS pct,
       row_number() OVER (
           PARTITION BY exam_id, candidate_id
           ORDER BY round(pct, 9) DESC NULLS LAST, learning_goal NULLS LAST
       ) AS position
FROM answer
WHERE learning_goal IS NOT NULL
GROUP BY exam_id, candidate_id, learning_goal
