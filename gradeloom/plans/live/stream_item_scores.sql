SELECT exam_id, item_id, count(*) AS n_marked,
       sum(earned)::DOUBLE / nullif(sum(possible), 0)::DOUBLE AS pct
FROM answer
GROUP BY ALL
