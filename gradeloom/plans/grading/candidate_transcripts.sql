SELECT candidate_id, test_name, len(grades) AS n_sittings, grades[1] AS first_grade,
       grades[-1] AS last_grade, list_max(grades) AS best_grade,
       nullif(list_position([g >= 5.5 FOR g IN grades], true), 0)::BIGINT AS sittings_to_pass
FROM (
    SELECT candidate_id, test_name, list(grade ORDER BY submitted_at, exam_id) AS grades
    FROM graded
    WHERE grade IS NOT NULL AND is_valid AND test_name IS NOT NULL
    GROUP BY ALL
)
