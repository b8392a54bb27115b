"""Edge-case test data: nulls, duplicates, ties, unusual numbers and text, and malformed files.

All data is synthetic, including the corrupted files.
"""

import csv
import random
from datetime import datetime, timedelta, timezone

from gradeloom.export_format import (
    ATTEMPT_HEADERS,
    CHOICE_ITEM_TYPES,
    ITEM_FIELDS,
    RESPONSE_FIELDS,
)
from tests.support.tables import csv_bytes

_BOM = b"\xef\xbb\xbf"
_TEXTS = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    "Ada ",
    "a|b",
    'say "hi"',
    "two\r\nlines",
    "x,y",
    "é",
    "é",
]
_TEXTS += ["\U0001f600", "￮", "back\\slash", "<&>", '""', "#1", "50%s", "cr\ronly"]
_NUMBERS = [
    "0",
    "1",
    "1",
    "2",
    "2,5",
    "2.50",
    "0,35",
    "-0,25",
    " 3 ",
    "+1",
    "0,00005",
    "1,99995",
]
_NUMBERS += ["0", "0,00", "-0", "0", "-0,0004", "016", "4.123456789012345678"]
_NON_NUMBERS = [
    None,
    "",
    "n.v.t.",
    "1,0,0",
    "1e2",
    ".5",
    "5.",
    "123456789",
    "1\n",
    "\t1",
    "١",
]
_TOTAL_POINTS = [
    "33",
    "60",
    "0",
    "27,5",
    "3,75",
    "0,21",
    "-2",
    "61",
    "42",
    "99999999.99995",
    None,
    "x",
]
_MAX_POINTS = ["60", "60", "60,00", "100", "50", "0", "-5", None]
_CANDIDATE_IDS = [
    "0",
    "42",
    "042",
    "",
    " ",
    "é",
    "Z",
    "a",
    "\U0001f600",
    "￮",
    *map(str, range(100, 120)),
]
_ITEM_IDS = [
    "",
    "I1",
    "i1",
    "I1.2",
    "I[3]",
    "\U0001f600",
    "￮",
    *(f"Q{n}" for n in range(9)),
]
_ITEM_TYPES = [*CHOICE_ITEM_TYPES, "Essay", "Numeriek", "essay", "", None]
_CHOICES = [None, "", "A", "B", "B", "B", "B", "b ", "A| C", "C| A| A", "A|B", "| "]
_CHOICES += ["B| " + "a very long choice " * 4, "waar", "a\nb", "É"]
_ANSWER_KEYS = [None, "", "A", "A| C", "AB", "onwaar", "A| "]
_LABELS = [
    None,
    "",
    " ",
    "U1",
    "U1",
    "u1",
    "G| one",
    "questions",
    "line\nbreak",
    "../up",
]
_OUTCOMES = ["Pass", "Pass", "Fail", "Fail", "Ongeldig", "ongeldig", "", None]
_MARKED_FLAGS = ["Ja"] * 12 + ["Nee", "ja", "Ja ", "", None]
_CUT_PERCENTAGES = [
    55.0,
    66.7,
    62.5,
    49.98,
    None,
    0.0,
    100.0,
    -55.0,
    float("nan"),
    0.35,
    55.0,
]
_CUT_PERCENTAGE_STRINGS = [
    "55",
    "55",
    " 62.5 ",
    "55,5",
    "55%",
    "0",
    "100",
    "99.99999",
    "+66.7",
    "",
    None,
]


def _random_timestamp(rng: random.Random) -> datetime:
    midnight = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return midnight + timedelta(
        days=rng.choice((-92, -1, 0, 3)), seconds=rng.choice((-1, 0, 7200))
    )


def _random_attempt(rng: random.Random, candidate_ids: list[str]) -> dict:
    return {
        **{name: rng.choice(_TEXTS) for name in ("first_name", "last_name")},
        "gender": rng.choice((*"VMVMVMv", *_TEXTS[:-7])),
        "keycode": rng.choice(_TEXTS),
        **{
            name: rng.choice(_LABELS[:7]) for name in ("test_name", "centre", "subject")
        },
        "form": rng.choice((None, "", "A", "B| \U0001f600\r\n")),
        "candidate_id": rng.choice(candidate_ids),
        "points": rng.choice(_TOTAL_POINTS),
        "max_points": rng.choice(_MAX_POINTS),
        "outcome": rng.choice(_OUTCOMES),
        "submitted_at": _random_timestamp(rng),
    }


def _random_question(rng: random.Random) -> dict:
    return {
        **{
            name: rng.choice(_TEXTS) for name in ("item_name", "score_type", "keywords")
        },
        "max_points": rng.choice(
            ("1", "2", "2,5", "3.5", "16", "16", "0", "-1", "", None)
        ),
        "answer_key": rng.choice(_ANSWER_KEYS),
        "item_type": rng.choice(_ITEM_TYPES),
        "learning_goal": rng.choice(_LABELS),
        "unit": rng.choice(_LABELS),
    }


def _random_response(rng: random.Random) -> dict:
    return {
        "points": rng.choice(_NUMBERS * 2 + _NON_NUMBERS),
        "response": rng.choice(_CHOICES),
        "display_time": rng.choice((None, -1, 0, rng.randint(1, 500))),
        "presented_order": rng.choice((None, 0, 1, 2)),
        "marked": rng.choice(_MARKED_FLAGS),
    }


def _random_export(rng: random.Random) -> list[list]:
    """Generate a shuffled header and random records, some of them truncated or duplicated."""
    item_ids = rng.sample(
        [*_ITEM_IDS[1:], 'a"b', "a,b", "a\nb"], rng.choice((0, 1, 3, 5))
    )
    omitted_fields = rng.sample(("LO", "Unit", "Trefwoorden"), rng.choice((0, 0, 1, 3)))

    def random_record() -> dict:
        attempt = _random_attempt(
            rng, [candidate_id for candidate_id in _CANDIDATE_IDS[:9] if candidate_id]
        )
        cells = {header: attempt[name] for name, header in ATTEMPT_HEADERS.items()}
        for item_id in item_ids:
            order = {"presented_order": rng.choice(("2", "2,0", "2.5", "x", None))}
            values = _random_question(rng) | _random_response(rng) | order
            for name, field in (ITEM_FIELDS | RESPONSE_FIELDS).items():
                if field not in omitted_fields:
                    cells[f"{field} [{item_id}]"] = values[name]
        return cells | dict.fromkeys(
            ("Naam []", "Naam [x] ", "naam [y]", "Unit [z]", ""), "?"
        )

    header = sorted(random_record(), key=lambda _: rng.random())
    rows = [header]
    for _ in range(rng.choice((0, 1, 6, 6, 12))):
        cells = random_record()
        min_length = header.index("Referentie") + 1
        length = rng.choice(
            (len(header),) * 4 + (rng.randint(min_length, len(header)),)
        )
        rows += [[cells[name] for name in header[:length]]] * rng.choice((1, 1, 1, 2))
    return rows


def _malformed_files(rng: random.Random) -> list[bytes | None]:
    header = list(ATTEMPT_HEADERS.values())
    header_line = csv_bytes([header])
    record = b"7,Ada,Arends,V,K,1,2,Pass,A,T,C,S"
    roster_header = [
        ["Cijfer", "Referentie", "Voornaam", "Achternaam", "Sleutelcode", "Naam [1]"]
    ]
    return [
        None,
        b"",
        _BOM + b"\r\n\n",
        header_line + "7,René".encode("latin-1"),
        header_line.decode().encode("utf-16"),
        header_line + b"7,\xed\xa0\x80",
        _BOM + _BOM + header_line,
        b" ",
        b'"' + header_line,
        b'a"b,' + header_line,
        b'"a"b,' + header_line,
        b'"Cijfer",' + header_line,
        b",," + header_line,
        csv_bytes([header], delimiter=";") + b'1;"a;b"',
        csv_bytes([header[1:] + ["Naam [9]", "Sleutel [9]"]]),
        csv_bytes(
            roster_header
            + [[rng.choice(_OUTCOMES), "007", text, text] for text in _TEXTS]
        ),
        header_line + record + b",",
        header_line + record + b'\n"7',
        header_line + b'7,"a"b',
        header_line + b'7,a"b',
        header_line + b'7, "a"',
        header_line + b"7,a\rb",
        header_line + b",Ada",
        header_line + b'""',
        csv_bytes([header[::-1]]) + b"S,C",
    ]
