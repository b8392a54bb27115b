"""Check queries against hand-calculated results for two sittings of a synthetic test.

The maximum score is 60 and the cut score is 55%, or exactly 33 points. Points map to grades as:

    points   0   11    22   33    42   60
    grade    1   2.5   4    5.5   7    10
"""

from datetime import date, timedelta

import pytest

from tests.support.catalogue import QUERIES
from tests.support.tables import DEFAULT_TIMESTAMP, assert_same_rows, write_warehouse

# Exam ID, candidate ID, form, centre, total points, points for marked item Q and unmarked essay E.
ATTEMPTS = [
    (1, "ann", "A", "North", 33, 2, None),
    (1, "ben", "A", "North", 22, 0, "9"),
    (1, "cy", "A", "South", 60, 2, None),
    (1, "di", "B", "South", 11, 1, "0"),
    (1, "ed", "B", "South", 22, 1, "9,5"),
    (2, "ben", "A", "North", 42, 2, None),
    (2, "di", "A", "South", 0, 0, None),
]


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    attempts, responses = [], []
    for row_no, (
        exam_id,
        candidate_id,
        form,
        centre,
        total,
        marked_points,
        essay_points,
    ) in enumerate(ATTEMPTS):
        key = {"exam_id": exam_id, "row_no": row_no, "candidate_id": candidate_id}
        attempts.append(
            key
            | {
                "form": form,
                "centre": centre,
                "subject": "Maths",
                "test_name": "Algebra",
            }
            | {
                "points": str(total),
                "max_points": "60",
                "submitted_at": DEFAULT_TIMESTAMP + timedelta(exam_id),
            }
        )
        responses += [
            key | {"item_id": "Q", "points": str(marked_points), "marked": "Ja"}
        ] * 10
        if essay_points:
            responses.append(
                key | {"item_id": "E", "points": essay_points, "response": "text"}
            )
    folder = write_warehouse(
        tmp_path_factory.mktemp("by hand"),
        exams=[
            {"exam_id": n, "cut_pct": 55.0, "held_on": date(2024, 5, n)} for n in (1, 2)
        ],
        questions=[
            {"exam_id": exam_id, "item_id": item_id, "max_points": max_points}
            for exam_id in (1, 2)
            for item_id, max_points in (("Q", "2"), ("E", "20"))
        ],
        attempts=attempts,
        responses=responses,
    )

    def assert_query_result(
        query_name: str, *expected: tuple, where: str = "true"
    ) -> None:
        result_df = QUERIES[query_name](spark, folder).filter(where)
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_results_are_aggregated_per_form(check):
    check(
        "form_results",
        (1, "A", 3, 2, 200 / 3, 6.5),
        (1, "B", 2, 0, 0.0, 3.25),
        (2, "A", 2, 1, 50.0, 4.0),
    )


def test_candidate_is_undecided_only_if_unmarked_points_can_reach_cut_score(check):
    check("undecided_candidates", (1, "ben", 1, 11.0, 4.0, 5.5))


def test_score_passes_at_cut_and_fails_when_cut_is_one_percent_higher(check):
    check(
        "cut_score_sweep",
        (2, 50, 2, 1, 50.0, (7.3 + 1) / 2),
        (2, 70, 2, 1, 50.0, (5.5 + 1) / 2),
        (2, 71, 2, 0, 0.0, (5.436619718 + 1) / 2),
        where="exam_id = 2 AND cut_pct IN (50, 70, 71)",
    )


def test_transcripts_aggregate_each_candidate_across_sittings(check):
    check(
        "candidate_transcripts",
        ("ann", "Algebra", 1, 5.5, 5.5, 5.5, 1),
        ("ben", "Algebra", 2, 4.0, 7.0, 7.0, 2),
        ("cy", "Algebra", 1, 10.0, 10.0, 10.0, 1),
        ("di", "Algebra", 2, 2.5, 1.0, 2.5, None),
        ("ed", "Algebra", 1, 4.0, 4.0, 4.0, None),
    )


def test_item_history_compares_scores_with_earlier_exams(check):
    check(
        "item_bank_history",
        ("Q", 1, date(2024, 5, 1), 50, 60.0, 0, None, False),
        ("Q", 2, date(2024, 5, 2), 20, 50.0, 50, 60.0, False),
    )


def test_pass_rates_roll_up_over_centres(check):
    north = (3, 2, 200 / 3, 5.5)
    south = (4, 1, 25.0, 4.375)
    check(
        "pass_rate_rollup",
        (0, None, None, None, 7, 3, 300 / 7, 34 / 7),
        (1, "North", None, None, *north),
        (2, "North", "Maths", None, *north),
        (3, "North", "Maths", "Algebra", *north),
        (1, "South", None, None, *south),
        (2, "South", "Maths", None, *south),
        (3, "South", "Maths", "Algebra", *south),
    )


def test_scores_are_equated_to_form_with_most_candidates(check):
    check(
        "equate_forms",
        (1, "ben", "A", "A", 22.0, 100 / 6, 22.0, 4.0),
        (1, "ann", "A", "A", 33.0, 50.0, 33.0, 5.5),
        (1, "cy", "A", "A", 60.0, 500 / 6, 60.0, 10.0),
        (1, "di", "B", "A", 11.0, 25.0, 22.0, 4.0),
        (1, "ed", "B", "A", 22.0, 75.0, 60.0, 10.0),
        where="exam_id = 1",
    )
