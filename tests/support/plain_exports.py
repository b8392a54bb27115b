"""Pure-Python reference implementation of export parsing, used to verify the Spark jobs."""

import re
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from hashlib import md5

from gradeloom.export_format import ATTEMPT_HEADERS, ITEM_FIELDS, RESPONSE_FIELDS
from tests.support.tables import read_table


def parse_decimal(cell: str | None) -> Decimal | None:
    if cell is None or not re.fullmatch(
        r"[+-]?[0-9]{1,8}([.,][0-9]+)?", cell.strip(" ")
    ):
        return None
    return (
        Decimal(cell.replace(",", ".")).quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0
    )


def cast_row(row: dict) -> dict:
    id_columns = ("candidate_id", "item_id")
    row = {
        name: None if value == "" and name not in id_columns else value
        for name, value in row.items()
    }
    row |= {
        name: parse_decimal(row[name])
        for name in ("points", "max_points")
        if name in row
    }
    return row | ({"marked": row["marked"] == "Ja"} if "marked" in row else {})


def latest_per_key(rows: list[dict], key: str) -> list[dict]:
    return list(
        {row[key]: row for row in sorted(rows, key=lambda row: row["row_no"])}.values()
    )


def select_columns(row: dict, columns: str) -> dict:
    return {name: row[name] for name in columns.split()}


@dataclass
class Exam:
    """The typed rows of one exam."""

    cut_pct: float | None = None
    attempts: list[dict] = field(default_factory=list)
    items: list[dict] = field(default_factory=list)
    responses: list[dict] = field(default_factory=list)

    @property
    def candidates(self) -> list[dict]:
        return latest_per_key(self.attempts, "candidate_id")

    @property
    def forms(self) -> list[dict]:
        return latest_per_key(self.attempts, "form")

    @property
    def graded(self) -> list[dict]:
        graded_ids = {
            response["candidate_id"]
            for response in self.responses
            if response["marked"]
        }
        return [
            candidate
            for candidate in self.candidates
            if candidate["candidate_id"] in graded_ids
        ]

    @property
    def answers(self) -> list[dict]:
        items_by_id = {item["item_id"]: item for item in self.items}
        marked_responses = [
            response for response in self.responses if response["marked"]
        ]
        return [
            items_by_id[r["item_id"]] | r
            for r in marked_responses
            if r["item_id"] in items_by_id
        ]

    def inventory(self) -> dict:
        return {
            "n_candidates": len(self.candidates),
            "n_forms": len(self.forms),
            "n_items": len(self.items),
            "n_responses": len(self.responses),
            "n_marked": sum(response["marked"] for response in self.responses),
            "candidate_points": Decimal(
                sum(candidate["points"] or 0 for candidate in self.candidates)
            ),
            "response_points": Decimal(
                sum(response["points"] or 0 for response in self.responses)
            ),
        }


@cache
def stored_exams(folder: str) -> dict[int, Exam]:
    """Load the exams with at least one attempt, question or response, keyed by exam ID."""
    exams = {}
    for table, attribute in dict(
        attempts="attempts", questions="items", responses="responses"
    ).items():
        for row in read_table(folder, table):
            getattr(exams.setdefault(row["exam_id"], Exam()), attribute).append(
                cast_row(row)
            )
    for row in read_table(folder, "exams"):
        if row["exam_id"] in exams and 0 < (row["cut_pct"] or 0) < 100:
            exams[row["exam_id"]].cut_pct = row["cut_pct"]
    return exams


def parse_csv(text: str) -> tuple[list[list[str]], bool]:
    """Return the records before the first quoting error, and whether all of the text parsed."""
    records, cells, pos = [], [], 0
    while pos < len(text) or cells:
        if not cells and text.startswith(("\n", "\r\n"), pos):
            pos = text.index("\n", pos) + 1
            continue
        end = pos
        if text.startswith('"', pos):
            while text.startswith('"', end):
                end = text.find('"', end + 1) + 1
                if end == 0:
                    return records, False
            cells.append(text[pos + 1 : end - 1].replace('""', '"'))
        else:
            while end < len(text) and text[end] not in ',"\r\n':
                end += 1
            cells.append(text[pos:end])
        if text.startswith(",", end):
            pos = end + 1
        elif end == len(text) or text.startswith(("\n", "\r\n"), end):
            records.append(cells)
            cells, pos = [], end
        else:
            return records, False
    return records, True


class Upload:
    """One row of the uploads table, with its validation result and, if valid, its parsed content."""

    def __init__(self, row: dict, required: tuple[str, ...] | None = None):
        self.row = row
        self.id = row["upload_id"]
        self.exam_id = row["exam_id"]
        self.digest = md5(row["csv_bytes"] or b"").hexdigest()
        self.header = []
        self.records = []
        self.item_ids = []
        self.missing = []
        self.verdict = self._read(row["csv_bytes"] or b"", required)

    def _read(self, content: bytes, required) -> str:
        content = content.removeprefix(b"\xef\xbb\xbf")
        if not content.strip(b"\r\n"):
            return "empty"
        try:
            rows, is_well_formed = parse_csv(content.decode())
        except UnicodeDecodeError:
            return "not_utf8"
        if not rows or len(set(rows[0])) < len(rows[0]):
            return "bad_header"
        self.header = rows.pop(0)
        item_name_columns = [
            name
            for name in self.header
            if name.startswith("Naam [") and name.endswith("]")
        ]
        self.item_ids = [name[6:-1] for name in item_name_columns if name[6:-1]]
        if required is None:
            fields = set((ITEM_FIELDS | RESPONSE_FIELDS).values()) - {
                "LO",
                "Unit",
                "Trefwoorden",
            }
            required = [
                f"{name} [{item_id}]" for name in fields for item_id in self.item_ids
            ]
            required += ATTEMPT_HEADERS.values()
        self.missing = sorted(set(required) - set(self.header))
        if self.missing:
            return "missing_column"
        self.records = [dict(zip(self.header, row)) for row in rows]
        has_extra_cells = any(len(row) > len(self.header) for row in rows)
        has_missing_id = any(not record.get("Referentie") for record in self.records)
        return (
            "bad_record"
            if has_extra_cells or has_missing_id or not is_well_formed
            else "sound"
        )

    def _per_item(self, fields: dict[str, str]):
        for row_no, record in enumerate(self.records, 1):
            for item_pos, item_id in enumerate(self.item_ids, 1):
                cells = {
                    name: record.get(f"{field} [{item_id}]")
                    for name, field in fields.items()
                }
                yield record, cast_row(cells) | dict(
                    row_no=row_no, item_id=item_id, item_pos=item_pos
                )

    def observations(self) -> list[dict]:
        rows = self._per_item(ITEM_FIELDS)
        return [row for record, row in rows if record.get("Cijfer") != "Ongeldig"]

    def exam(self) -> Exam:
        cut_pct = (
            None
            if "," in (self.row["cut_text"] or "")
            else parse_decimal(self.row["cut_text"])
        )
        exam = Exam(float(cut_pct) if cut_pct and 0 < cut_pct < 100 else None)
        for row_no, record in enumerate(self.records, 1):
            cells = {
                name: record.get(header) for name, header in ATTEMPT_HEADERS.items()
            }
            exam.attempts.append(cast_row(cells) | {"row_no": row_no})
        for record, row in self._per_item(RESPONSE_FIELDS):
            order = parse_decimal(row["presented_order"])
            row["presented_order"] = (
                int(order) if order is not None and order % 1 == 0 else None
            )
            row["display_time"] = parse_decimal(row["display_time"])
            exam.responses.append(row | {"candidate_id": record["Referentie"]})
        item_rows = self.observations()
        rows_with_max_points = [
            row for row in item_rows if row["max_points"] is not None
        ]
        exam.items = list(
            {row["item_id"]: row for row in item_rows + rows_with_max_points}.values()
        )
        return exam


@cache
def uploads(folder: str, required: tuple[str, ...] | None = None) -> list[Upload]:
    """Load all uploads, oldest first."""
    rows = sorted(
        read_table(folder, "uploads"), key=lambda r: (r["uploaded_at"], r["upload_id"])
    )
    return [Upload(row, required) for row in rows]


def valid_uploads(folder: str, required: tuple[str, ...] | None = None) -> list[Upload]:
    return [upload for upload in uploads(folder, required) if upload.verdict == "sound"]


def latest_uploads(
    folder: str, required: tuple[str, ...] | None = None
) -> list[Upload]:
    return list(
        {upload.exam_id: upload for upload in valid_uploads(folder, required)}.values()
    )
