WITH sitting AS (
    SELECT item_id, exam_id, held_on, count(*) AS n, sum(earned) AS earned,
           sum(possible) AS possible
    FROM answer JOIN exams USING (exam_id)
    GROUP BY ALL
)
SELECT s.item_id, s.exam_id, s.held_on, s.n,
       s.earned::DOUBLE / nullif(s.possible, 0)::DOUBLE AS pct,
       coalesce(sum(e.n), 0)::BIGINT AS earlier_n,
       sum(e.earned)::DOUBLE / nullif(sum(e.possible), 0)::DOUBLE AS earlier_pct,
       coalesce(s.n >= 20 AND earlier_n >= 20 AND round(abs(pct - earlier_pct), 9) >= 20, false)
           AS shifted
FROM sitting s
LEFT JOIN sitting e ON e.item_id = s.item_id AND e.held_on < s.held_on
GROUP BY s.item_id, s.exam_id, s.held_on, s.n, s.earned, s.possible
