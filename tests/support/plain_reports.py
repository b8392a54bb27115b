"""Reference grades and report lines for one exam, using exact arithmetic to verify the Spark jobs."""

from collections import Counter, defaultdict
from fractions import Fraction

from gradeloom.export_format import CHOICE_ITEM_TYPES
from tests.support.plain_exports import Exam


def safe(value: str | None) -> str:
    return (value or "").translate(str.maketrans("|\r\n", "/  "))


def points(value) -> str:
    return "" if value is None else f"{value.normalize():f}"


def format_one_decimal(value) -> str:
    return "" if value is None else f"{float(value):.1f}"


def percent(part, whole) -> Fraction | None:
    return (
        100 * Fraction(part) / Fraction(whole) if part is not None and whole else None
    )


def _interpolate(x, xs, ys):
    """Interpolate piecewise linearly through three points, clamping ``x`` to their range."""
    x = min(max(x, xs[0]), xs[2])
    segment = int(x > xs[1])
    return ys[segment] + (ys[segment + 1] - ys[segment]) * (x - xs[segment]) / (
        xs[segment + 1] - xs[segment]
    )


def _grade_scale(max_points, cut_pct):
    max_score = Fraction(max_points)
    return (0, max_score * Fraction(str(cut_pct)) / 100, max_score), (
        1,
        Fraction(11, 2),
        10,
    )


def grade(candidate: dict, cut_pct: float | None) -> Fraction | None:
    if (
        candidate["points"] is None
        or cut_pct is None
        or (candidate["max_points"] or 0) <= 0
    ):
        return None
    return round(
        _interpolate(
            Fraction(candidate["points"]),
            *_grade_scale(candidate["max_points"], cut_pct),
        ),
        9,
    )


def sort_by_points(exam: Exam) -> list[dict]:
    return sorted(
        exam.graded,
        key=lambda c: (c["points"] is None, -(c["points"] or 0), c["candidate_id"]),
    )


def sort_by_name(exam: Exam) -> list[dict]:
    return sorted(
        exam.graded,
        key=lambda c: (c["first_name"] or "", c["last_name"] or "", c["candidate_id"]),
    )


def primary_form(exam: Exam) -> dict:
    empty_form = dict.fromkeys(("form", "test_name", "max_points"))
    return min(exam.forms, key=lambda form: form["row_no"], default=empty_form)


def summary_lines(exam: Exam) -> list[str]:
    form = primary_form(exam)
    max_points = form["max_points"]
    lines = [f"Toets {safe(form['test_name'])}", f"Max score {points(max_points)}"]
    if exam.cut_pct is None:
        return lines
    cut_pct = Fraction(str(exam.cut_pct))
    grades = [
        g
        for candidate in exam.graded
        if (g := grade(candidate, exam.cut_pct)) is not None
    ]
    return lines + [
        f"Cesuur {format_one_decimal(cut_pct)}%",
        f"Voldoende {format_one_decimal(None if max_points is None else Fraction(max_points) * cut_pct / 100)} punten",
        f"Gokkans {format_one_decimal(2 * cut_pct - 100)}%",
        f"Slagingspercentage {format_one_decimal(percent(sum(g >= 5.5 for g in grades), len(grades)))}%",
    ]


def conversion_lines(exam: Exam) -> list[str]:
    max_points = primary_form(exam)["max_points"]
    if exam.cut_pct is None or (max_points or 0) <= 0:
        return []
    scores, grades = _grade_scale(max_points, exam.cut_pct)
    bounds = [
        format_one_decimal(_interpolate(band + Fraction(1, 2), grades, scores))
        for band in range(11)
    ]
    return [f"{bounds[band - 1]} - {bounds[band]} | {band}" for band in range(1, 11)]


def score_lines(exam: Exam) -> list[str]:
    lines = []
    for candidate in sort_by_points(exam):
        cells = [
            safe(candidate["first_name"]),
            safe(candidate["last_name"]),
            points(candidate["points"]),
        ]
        cells.append(
            format_one_decimal(percent(candidate["points"], candidate["max_points"]))
        )
        if exam.cut_pct is not None:
            candidate_grade = grade(candidate, exam.cut_pct)
            cells.append("" if candidate_grade is None else str(round(candidate_grade)))
        lines.append(" | ".join(cells))
    return lines


def label_lines(answers: list[dict], label_column: str) -> list[str]:
    groups = defaultdict(list)
    for answer in answers:
        if answer[label_column] is not None or label_column == "item_type":
            groups[answer[label_column]].append(answer)
    lines = {}
    for label, rows in groups.items():
        pct = percent(
            sum(r["points"] or 0 for r in rows), sum(r["max_points"] or 0 for r in rows)
        )
        cells = [safe(label), str(len({row["item_id"] for row in rows}))]
        if label_column == "item_id":
            max_points = rows[0]["max_points"]
            cells = [
                safe(rows[0]["item_name"]),
                "" if max_points is None else str(round(max_points)),
            ]
        lines[pct is None, -(pct or 0), label is None, label or ""] = " | ".join(
            [*cells, format_one_decimal(pct)]
        )
    return [lines[sort_key] for sort_key in sorted(lines)]


def breakdown(exam: Exam) -> dict[str, list[str]]:
    answers = exam.answers
    return {
        "item-type": label_lines(answers, "item_type"),
        "units": label_lines(answers, "unit"),
        "learning-goals": label_lines(answers, "learning_goal"),
        "answer-score": label_lines(answers, "item_id"),
    }


def choice_matrix(exam: Exam) -> list[str]:
    items = [item for item in exam.items if item["item_type"] in CHOICE_ITEM_TYPES]
    choice_counts = {item["item_id"]: Counter() for item in items}
    for response in exam.responses:
        if response["item_id"] in choice_counts and response["response"]:
            choice_counts[response["item_id"]].update(response["response"].split("| "))
    columns = sorted(set().union(*choice_counts.values()))
    rows = [
        ["Vraag", *map(safe, columns)],
        ["-----", *("-" * len(name) for name in columns)],
    ]
    for item in sorted(items, key=lambda item: (item["item_pos"], item["item_id"])):
        correct_choices = item["answer_key"].split("| ") if item["answer_key"] else []
        cells = {
            c: f"**{n}**" if c in correct_choices else str(n)
            for c, n in choice_counts[item["item_id"]].items()
        }
        rows.append(
            [safe(item["item_name"]), *(cells.get(name, "") for name in columns)]
        )
    return [" | ".join(row) for row in rows]


def feedback(exam: Exam) -> list[dict]:
    answers_by_candidate = defaultdict(list)
    for answer in sorted(
        exam.answers, key=lambda a: (a["item_pos"], a["item_id"], a["row_no"])
    ):
        answers_by_candidate[answer["candidate_id"]].append(answer)
    return [
        {
            "candidate_id": candidate["candidate_id"],
            "title": f"{safe(candidate['first_name'])} {safe(candidate['last_name'])}",
            "unit_lines": "\n".join(
                label_lines(answers_by_candidate[candidate["candidate_id"]], "unit")
            ),
            "goal_lines": "\n".join(
                label_lines(
                    answers_by_candidate[candidate["candidate_id"]], "learning_goal"
                )
            ),
            "answer_lines": "\n".join(
                map(_answer_line, answers_by_candidate[candidate["candidate_id"]])
            ),
        }
        for candidate in sort_by_name(exam)
    ]


def _answer_line(answer: dict) -> str:
    response_cell = f"{safe(answer['response'])} ({safe(answer['answer_key'])})"
    points_cell = f"{points(answer['points'])} / {points(answer['max_points'])}"
    return " | ".join([safe(answer["item_name"]), response_cell, points_cell])


def sections(exam: Exam) -> dict[str, tuple[int, list[str]]]:
    """Return the entry count and ordered text fragments of each section the exam has data for."""
    tables = {name: (len(lines), lines) for name, lines in breakdown(exam).items()}
    matrix = choice_matrix(exam)
    feedback_rows = feedback(exam)
    text_columns = ("title", "unit_lines", "goal_lines", "answer_lines")
    all_sections = {
        "test-title": (1, [safe(primary_form(exam)["form"]), *summary_lines(exam)]),
        "translation": (10, conversion_lines(exam)),
        "student-score": (len(exam.graded), score_lines(exam)),
        **tables,
        "distribution": (len(matrix) - 2, matrix),
        "student-detail": (
            len(feedback_rows),
            [row[column] for row in feedback_rows for column in text_columns],
        ),
    }
    is_omitted = {
        "translation": exam.cut_pct is None,
        "units": all(item["unit"] is None for item in exam.items),
        "learning-goals": tables["learning-goals"][0] == 0,
    }
    return {
        name: content
        for name, content in all_sections.items()
        if not is_omitted.get(name)
    }


def assert_in_order(document: str, fragments: list[str]) -> None:
    pos = 0
    for fragment in fragments:
        assert fragment in document[pos:], f"{fragment!r} is missing or out of place"
        pos = document.index(fragment, pos) + len(fragment)
