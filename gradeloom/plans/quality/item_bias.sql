WITH judged AS (
    SELECT exam_id, row_no, item_id, form, gender, points >= max_points AS is_right,
           count(*) FILTER (points >= max_points) OVER (PARTITION BY exam_id, row_no) AS n_right
    FROM score
    JOIN (SELECT DISTINCT exam_id, row_no, form, gender FROM attempt) USING (exam_id, row_no)
    WHERE max_points > 0 AND gender IN ('V', 'M')
),
stratum AS (
    SELECT item_id, count(*) AS t,
           count(*) FILTER (gender = 'V' AND is_right) AS a,
           count(*) FILTER (gender = 'V' AND NOT is_right) AS b,
           count(*) FILTER (gender = 'M' AND is_right) AS c,
           count(*) FILTER (gender = 'M' AND NOT is_right) AS d
    FROM judged
    GROUP BY item_id, exam_id, form, n_right
)
SELECT item_id, sum(a + b)::BIGINT AS n_women, sum(c + d)::BIGINT AS n_men,
       count(*) FILTER (a + b > 0 AND c + d > 0) AS n_strata,
       sum(a * d / t) / nullif(sum(b * c / t), 0) AS odds_ratio
FROM stratum
GROUP BY item_id
