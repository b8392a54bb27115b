"""A synthetic exam with three items and four candidates, small enough to verify by hand."""

from gradeloom.export_format import ATTEMPT_HEADERS, ITEM_FIELDS, RESPONSE_FIELDS
from tests.support.tables import csv_bytes

# Item name, max points, answer key, item type, score type, learning goal, unit and keywords.
ITEMS = {
    "I1": ("First", "1", "B", "Meerkeuzevraag", "", "LO1| solve", "Algebra", ""),
    "I2": ("Second", "4", "A| C", "Meerdere antwoorden", "", "LO2", "Algebra", ""),
    "I3": ("Third", "5", "", "Essay", "", "LO2", "", ""),
}

# Candidate ID, first and last name, total points, outcome, marked flag, (response, points) per item.
ADA = (
    "101",
    "Ada",
    "Arends",
    "10",
    "Pass",
    "Ja",
    [("B", "1"), ("A| C", "4"), ("text", "5")],
)
BO = (
    "102",
    "Bo",
    "Bakker",
    "5,5",
    "Pass",
    "Ja",
    [("B", "1"), ("A", "2"), ("text", "2,5")],
)
CAS = ("103", "Cas", "Claes", "2", "Fail", "Ja", [("A", "0"), ("", "0"), ("text", "2")])
DEE = (
    "104",
    "Dee",
    "Dirks",
    "0",
    "Ongeldig",
    "Nee",
    [("D", "0"), ("", "0"), ("", "0")],
)


def export(*attempts: tuple) -> bytes:
    """Build the exam's CSV export from the given attempts."""
    fields = [*ITEM_FIELDS.values(), *RESPONSE_FIELDS.values()]
    rows = [
        [
            *ATTEMPT_HEADERS.values(),
            *(f"{f} [{item_id}]" for item_id in ITEMS for f in fields),
        ]
    ]
    for (
        candidate_id,
        first_name,
        last_name,
        total,
        outcome,
        marked,
        answers,
    ) in attempts:
        row = [
            candidate_id,
            first_name,
            last_name,
            "X",
            f"KEY{candidate_id}",
            total,
            "10",
            outcome,
        ]
        row += ["Form A", "Maths 1", "North", "Maths"]
        for order, (item, (response, points)) in enumerate(
            zip(ITEMS.values(), answers), 1
        ):
            row += [*item, points, response, "30", order, marked]
        rows.append(row)
    return csv_bytes(rows)


FULL_EXPORT = export(ADA, BO, CAS, DEE)
