SELECT exam_id, item_id, choice, item_name, coalesce(n, 0) AS n,
       coalesce(list_contains(string_split(answer_key, '| '), choice), false) AS is_key
FROM question
JOIN (SELECT DISTINCT exam_id, choice FROM pick) USING (exam_id)
LEFT JOIN pick USING (exam_id, item_id, choice)
WHERE is_choice
