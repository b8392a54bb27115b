-- The typed tables and the notions that the statements share.
WITH number AS (
    SELECT cell, CAST(replace(trim(cell, ' '), ',', '.') AS DECIMAL(30, 4)) AS value
    FROM (
        SELECT points AS cell FROM attempts
        UNION SELECT max_points FROM attempts
        UNION SELECT max_points FROM questions
        UNION SELECT points FROM responses
    )
    WHERE regexp_full_match(cell, ' *[+-]?[0-9]{1,8}([.,][0-9]+)? *')
),
cut AS (
    SELECT exam_id, cut_pct FROM exams WHERE cut_pct > 0 AND cut_pct < 100
),
attempt AS (
    SELECT exam_id, row_no, candidate_id, submitted_at, p.value AS points, m.value AS max_points,
           nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
           nullif(gender, '') AS gender, nullif(keycode, '') AS keycode,
           nullif(outcome, '') AS outcome, nullif(form, '') AS form,
           nullif(test_name, '') AS test_name, nullif(centre, '') AS centre,
           nullif(subject, '') AS subject, outcome IS DISTINCT FROM 'Ongeldig' AS is_valid
    FROM attempts
    LEFT JOIN number p ON p.cell = attempts.points
    LEFT JOIN number m ON m.cell = attempts.max_points
),
question AS (
    SELECT exam_id, item_id, item_pos, value AS max_points, nullif(item_name, '') AS item_name,
           nullif(answer_key, '') AS answer_key, nullif(item_type, '') AS item_type,
           nullif(learning_goal, '') AS learning_goal, nullif(unit, '') AS unit,
           coalesce(item_type IN ('Meerkeuzevraag', 'Meerdere antwoorden', 'Eender/of'), false)
               AS is_choice
    FROM questions
    LEFT JOIN number ON cell = questions.max_points
),
reply AS (
    SELECT exam_id, row_no, candidate_id, item_id, presented_order, submitted_at, value AS points,
           nullif(response, '') AS response, marked IS NOT DISTINCT FROM 'Ja' AS marked
    FROM responses
    LEFT JOIN number ON cell = responses.points
),
candidate AS (
    SELECT * FROM attempt
    QUALIFY row_number() OVER (PARTITION BY exam_id, candidate_id ORDER BY row_no DESC) = 1
),
last_of_form AS (
    SELECT * FROM attempt
    QUALIFY row_number() OVER (PARTITION BY exam_id, form ORDER BY row_no DESC) = 1
),
main_form AS (
    SELECT exam_id, form, test_name, max_points, count(*) OVER (PARTITION BY exam_id) AS n_forms
    FROM last_of_form
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY row_no) = 1
),
attempt_grade AS (
    SELECT DISTINCT exam_id, row_no, cut_pct,
           CASE WHEN points IS NOT NULL AND max_points > 0
                THEN round(1 + 4.5 * least(pct, cut_pct) / cut_pct
                             + 4.5 * greatest(pct - cut_pct, 0) / (100 - cut_pct), 9) END AS grade
    FROM (
        SELECT *, 100 * least(greatest(points, 0), max_points)::DOUBLE / max_points::DOUBLE AS pct
        FROM attempt LEFT JOIN cut USING (exam_id)
    )
),
graded AS (
    SELECT *, round_even(grade, 0)::INTEGER AS whole_grade
    FROM candidate
    JOIN attempt_grade USING (exam_id, row_no)
    SEMI JOIN (SELECT * FROM reply WHERE marked) USING (exam_id, candidate_id)
),
exam_result AS (
    SELECT exam_id, count(*) AS n_graded, count(grade) AS n_candidates,
           count(*) FILTER (grade >= 5.5) AS n_passed,
           100 * n_passed / nullif(n_candidates, 0) AS pass_pct
    FROM graded
    GROUP BY exam_id
),
-- earned and possible are whole numbers, scaled so that their quotient is a percentage.
answer AS (
    SELECT *, (coalesce(points, 0) * 1000000)::HUGEINT AS earned,
           (max_points * 10000)::HUGEINT AS possible
    FROM reply JOIN question USING (exam_id, item_id)
    WHERE marked
),
score AS (
    SELECT DISTINCT exam_id, row_no, item_id, coalesce(points, 0) AS points, max_points FROM answer
),
pick AS (
    SELECT exam_id, item_id, choice, count(*) AS n,
           coalesce(list_contains(string_split(answer_key, '| '), choice), false) AS is_key
    FROM (
        SELECT exam_id, item_id, answer_key, unnest(string_split(response, '| ')) AS choice
        FROM reply JOIN question USING (exam_id, item_id)
        WHERE is_choice
    )
    GROUP BY exam_id, item_id, choice, answer_key
)
