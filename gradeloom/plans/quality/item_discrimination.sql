SELECT exam_id, item_id, count(*) AS n, round(avg(points), 9) AS mean_points,
       CASE WHEN min(points) < max(points) AND min(rest) < max(rest)
            THEN round(corr(points, rest), 9) END AS item_rest
FROM (SELECT *, sum(points) OVER (PARTITION BY exam_id, row_no) - points AS rest FROM score)
GROUP BY ALL
