"""Tests for item statistics and score matrices on small synthetic exams with hand-computed results."""

import pytest

from gradeloom.cli import main
from gradeloom.jobs.matrices import write_score_matrices
from gradeloom.sources.warehouse import Warehouse
from tests.support.catalogue import QUERIES
from tests.support.tables import read_csv, write_warehouse


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {"candidate_id": "0", **defaults, **dict(zip(columns.split(), row))}
        for row in values
    ]


@pytest.fixture
def result(spark, tmp_path):
    def run(name: str, **tables) -> list[tuple]:
        folder = write_warehouse(tmp_path, **tables)
        return sorted(map(tuple, QUERIES[name](spark, folder).collect()))

    return run


def test_score_matrix_preserves_order_ids_and_zeros_and_is_overwritten(spark, tmp_path):
    item_ids = ["points", "", 'a,"b"\r\n', " é"]
    attempts = [
        (10, "", 'say "no",\n', "2,50"),
        (-3, "007", "", "x"),
        (9, " 7 ", "Ongeldig", "-1"),
    ]
    marks = [(10, "", None, "Ja"), (10, " é", "0,25", "Ja"), (-3, "points", "30", "Ja")]
    ignored = [(-3, "", "1", "Nee"), (9, "no question", "1", "Ja"), (4, "", "1", "Ja")]
    folder = write_warehouse(
        tmp_path / "in",
        attempts=rows("row_no candidate_id outcome points", *attempts * 2)
        + rows("exam_id row_no", (2, 1)),
        questions=rows("item_pos item_id", *enumerate(item_ids)),
        responses=rows("row_no item_id points marked", *marks * 2, *ignored),
    )
    warehouse = Warehouse(spark, folder)
    output = tmp_path / "out"
    matrix_df = write_score_matrices(
        warehouse.attempts, warehouse.items, warehouse.responses, str(output), 2
    )
    assert sorted(map(tuple, matrix_df.collect())) == [
        (1, -3, "007", None, None, [30, None, None, None]),
        (1, 9, " 7 ", "Ongeldig", -1, [None] * 4),
        (1, 10, "", 'say "no",\n', 2.5, [None, 0, None, 0.25]),
        (2, 1, "0", None, None, []),
    ]
    header = ["row_no", "candidate_id", "outcome", "points", *item_ids]
    records = [
        ["-3", "007", "", "", "30", "", "", ""],
        ["9", " 7 ", "Ongeldig", "-1", "", "", "", ""],
        ["10", "", 'say "no",\n', "2.5", "", "0", "", "0.25"],
    ]
    part_files = sorted(output.glob("exam_id=1/*.csv"))
    assert list(map(read_csv, part_files)) == [
        [header, *records[:2]],
        [header, records[2]],
    ]
    main(["matrices", folder, str(output)])
    assert list(map(read_csv, part_files)) == [[header, *records], []]
