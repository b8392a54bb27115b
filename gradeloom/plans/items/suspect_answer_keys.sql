SELECT exam_id, item_id, item_name, answer_key, coalesce(best, 0) AS key_n,
       choice AS rival, n AS rival_n
FROM (
    SELECT * FROM pick
    WHERE NOT is_key
    QUALIFY row_number() OVER (PARTITION BY exam_id, item_id ORDER BY n DESC, choice) = 1
)
JOIN question USING (exam_id, item_id)
LEFT JOIN (
    SELECT exam_id, item_id, max(n) AS best FROM pick WHERE is_key GROUP BY ALL
) USING (exam_id, item_id)
WHERE n >= 10 AND n > coalesce(best, 0)
