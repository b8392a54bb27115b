SELECT exam_id, item_id, item_name, max_points::DOUBLE AS max_points,
       sum(earned)::DOUBLE / nullif(sum(possible), 0)::DOUBLE AS pct,
       row_number() OVER (
           PARTITION BY exam_id ORDER BY round(pct, 9) DESC NULLS LAST, item_id
       ) AS position
FROM answer
GROUP BY exam_id, item_id, item_name, max_points
