"""A small synthetic exam: 12 candidates, 10 multiple-choice items, every response duplicated."""

from gradeloom.sources.warehouse import Warehouse
from tests.support.tables import write_warehouse

N_PEOPLE, N_ITEMS = 12, 10


def build_small_exam(spark, folder) -> Warehouse:
    """Build a warehouse in which candidate ``n`` answers the first ``n % 3`` items correctly."""
    attempts = [
        {
            "row_no": n,
            "candidate_id": str(n),
            "gender": "VM"[n % 2],
            "first_name": f"P{n}",
        }
        for n in range(N_PEOPLE)
    ]
    defaults = {
        "max_points": "1",
        "item_type": "Eender/of",
        "answer_key": "A",
        "unit": "U",
    }
    questions = [
        defaults | {"item_id": f"i{n}", "item_pos": n, "item_name": f"Q{n}"}
        for n in range(N_ITEMS)
    ]
    correct = {"points": "1", "response": "A"}
    incorrect = {"points": "0", "response": "B"}
    responses = [
        attempt
        | {"item_id": f"i{n}", "marked": "Ja", "presented_order": n + 1}
        | (correct if n < attempt["row_no"] % 3 else incorrect)
        for attempt in attempts
        for n in range(N_ITEMS)
    ]
    tables = {"attempts": attempts, "questions": questions, "responses": 2 * responses}
    return Warehouse(
        spark, write_warehouse(folder, exams=[{"cut_pct": 50.0}], **tables)
    )
