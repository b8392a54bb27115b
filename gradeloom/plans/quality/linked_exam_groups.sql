WITH RECURSIVE link AS (
    SELECT DISTINCT a.exam_id AS here, b.exam_id AS there
    FROM questions a JOIN questions b USING (item_id)
),
reach (exam_id, here) AS (
    SELECT exam_id, exam_id FROM questions
    UNION
    SELECT exam_id, there FROM reach JOIN link USING (here)
),
member AS (
    SELECT exam_id, min(here) AS group_id FROM reach GROUP BY ALL
)
SELECT exam_id, group_id, n_exams, n_items
FROM member
JOIN (
    SELECT group_id, count(DISTINCT exam_id) AS n_exams, count(DISTINCT item_id) AS n_items
    FROM member JOIN questions USING (exam_id)
    GROUP BY ALL
) USING (group_id)
