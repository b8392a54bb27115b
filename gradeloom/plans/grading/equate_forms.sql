WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY exam_id, form) AS n_form,
           count(*) OVER (PARTITION BY exam_id, form ORDER BY points) AS at_or_below,
           2 * at_or_below - count(*) OVER (PARTITION BY exam_id, form, points) AS halves_below
    FROM graded
    WHERE points IS NOT NULL
),
base AS (
    SELECT exam_id, form AS base_form, max_points AS base_max FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY exam_id ORDER BY n_form DESC, form NULLS LAST, row_no DESC
    ) = 1
),
equated AS (
    SELECT own.exam_id, own.candidate_id, own.form, base_form, own.points, own.cut_pct, base_max,
           50 * own.halves_below / own.n_form AS percentile, min(peer.points) AS equated_points
    FROM scored own
    JOIN base USING (exam_id)
    JOIN scored peer ON peer.exam_id = own.exam_id AND peer.form IS NOT DISTINCT FROM base_form
    WHERE 2 * peer.at_or_below * own.n_form >= own.halves_below * peer.n_form
    GROUP BY ALL
)
SELECT exam_id, candidate_id, form, base_form, points::DOUBLE AS points, percentile,
       equated_points::DOUBLE AS equated_points,
       CASE WHEN base_max > 0
            THEN round(1 + 4.5 * least(pct, cut_pct) / cut_pct
                         + 4.5 * greatest(pct - cut_pct, 0) / (100 - cut_pct), 9) END AS equated_grade
FROM (
    SELECT *, 100 * least(greatest(equated_points, 0), base_max)::DOUBLE / base_max::DOUBLE AS pct
    FROM equated
)
