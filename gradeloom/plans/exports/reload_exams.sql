SELECT exam_id, upload_id, n_candidates, n_forms, n_items, n_responses, response_points
FROM latest_upload
UNION ALL
SELECT exam_id, NULL, coalesce(people, 0), coalesce(forms, 0), coalesce(asked, 0),
       coalesce(given, 0), coalesce(earned, 0)::DOUBLE
FROM (
    SELECT exam_id, count(DISTINCT candidate_id) AS people,
           count(DISTINCT coalesce(form, '')) AS forms
    FROM attempt GROUP BY ALL
)
FULL JOIN (SELECT exam_id, count(*) AS asked FROM question GROUP BY ALL) USING (exam_id)
FULL JOIN (
    SELECT exam_id, count(*) AS given, sum(points) AS earned FROM reply GROUP BY ALL
) USING (exam_id)
WHERE exam_id NOT IN (SELECT exam_id FROM latest_upload)
