SELECT exam_id, candidate_id, unit, count(DISTINCT item_id) AS n_items,
       sum(earned)::DOUBLE / nullif(sum(possible), 0)::DOUBLE AS pct,
       row_number() OVER (
           PARTITION BY exam_id, candidate_id
           ORDER BY round(pct, 9) DESC NULLS LAST, unit NULLS LAST
       ) AS position
FROM answer
GROUP BY exam_id, candidate_id, unit
