WITH rested AS (
    SELECT *, sum(points) OVER (PARTITION BY exam_id, row_no) - points AS rest
    FROM (
        SELECT DISTINCT exam_id, row_no, item_id, coalesce(points, 0) AS points, response,
               answer_key, is_choice
        FROM answer
    )
),
picked AS (
    SELECT exam_id, item_id, answer_key, rest, n_all, all_rests,
           unnest(list_distinct(string_split(response, '| '))) AS choice
    FROM (
        SELECT *, count(*) OVER item AS n_all, sum(rest) OVER item AS all_rests
        FROM rested
        WHERE is_choice
        WINDOW item AS (PARTITION BY exam_id, item_id)
    )
)
SELECT exam_id, item_id, choice,
       coalesce(list_contains(string_split(answer_key, '| '), choice), false) AS is_key,
       count(*) AS n, sum(rest)::DOUBLE / n AS mean_rest, n_all - n AS n_others,
       (all_rests - sum(rest))::DOUBLE / nullif(n_others, 0) AS others_mean_rest
FROM picked
GROUP BY exam_id, item_id, choice, answer_key, n_all, all_rests
