"""End-to-end CLI tests from input CSVs to output files, checked against hand-computed values."""

import json
import re
from hashlib import md5
from xml.etree import ElementTree

import pytest

from gradeloom.cli import main
from gradeloom.sources.store import ExamStore, compute_reconciliation_totals
from tests.support.small_exam import ADA, BO, FULL_EXPORT, export
from tests.support.tables import (
    write_files,
    read_csv,
    read_partitioned_document,
    write_table,
    write_warehouse,
)

pytestmark = pytest.mark.usefixtures("spark")

EXPECTED_REPORT_PREFIX = """\
Form A
======

- Toets Maths 1
- Max score 10
- Cesuur 55.0%
- Voldoende 5.5 punten
- Gokkans 10.0%
- Slagingspercentage 66.7%

Omrekeningstabel
================

Score | Cijfer
----- | -----:
0.0 - 0.6 | 1
0.6 - 1.8 | 2
1.8 - 3.1 | 3
3.1 - 4.3 | 4
4.3 - 5.5 | 5
5.5 - 6.5 | 6
6.5 - 7.5 | 7
7.5 - 8.5 | 8
8.5 - 9.5 | 9
9.5 - 10.0 | 10

Student scores
==============

Voornaam | Achternaam | Behaalde punten | Percentage | Cijfer
-------- | ---------- | --------------: | ---------: | -----:
Ada | Arends | 10 | 100.0 | 10
Bo | Bakker | 5.5 | 55.0 | 6
Cas | Claes | 2 | 20.0 | 3

Item types
==========

Itemtype | Aantal | Percentage
-------- | -----: | ---------:
Meerkeuzevraag | 1 | 66.7
Essay | 1 | 63.3
Meerdere antwoorden | 1 | 50.0

Units
=====

Unit | Aantal | Percentage
---- | -----: | ---------:
Algebra | 2 | 53.3

Leerdoelen
==========

Leerdoel | Aantal | Percentage
-------- | -----: | ---------:
LO1/ solve | 1 | 66.7
LO2 | 2 | 57.4

Gemiddelde score per vraag
==========================

Vraag | MaxScore | Percentage
----- | -------: | ---------:
First | 1 | 66.7
Third | 5 | 63.3
Second | 4 | 50.0

Antwoord distributie meerkeuzevragen
====================================

Vraag | A | B | C | D
----- | - | - | - | -
First | 1 | **2** |  | 1
Second | **2** |  | **1** |\x20

Gemaakte toetsen
================

Ada Arends
----------
"""
EXPECTED_BO_FEEDBACK = """

Bo Bakker
---------

Unit | Aantal | Percentage
---- | -----: | ---------:
Algebra | 2 | 60.0

Leerdoel | Aantal | Percentage
-------- | -----: | ---------:
LO1/ solve | 1 | 100.0
LO2 | 2 | 50.0

Vraag | Gegeven antwoord (Goede antwoord) | Behaalde score / Max score
----- | --------------------------------- | -------------------------:
First | B (B) | 1 / 1
Second | A (A/ C) | 2 / 4
Third | text () | 2.5 / 5

Cas Claes
"""
# Synthetic export truncated inside a quoted field.
MALFORMED_EXPORT = FULL_EXPORT + b'"105'


def test_report_is_written_and_overwritten_on_rerun(tmp_path):
    source = write_files(
        tmp_path / "in box", {"maths.csv": FULL_EXPORT, "bad.csv": MALFORMED_EXPORT}
    )
    output = tmp_path / "out 100%"
    report = output / "upload_id=maths.csv" / "report.md"

    main(["report", source, str(output), "--cut", "55"])
    assert report.read_text().startswith(EXPECTED_REPORT_PREFIX)
    assert EXPECTED_BO_FEEDBACK in report.read_text()
    assert "Dee" not in report.read_text()

    sections = ["--sections", "translation", "student-score"]
    main(["report", f"{source}/maths.csv", str(output), *sections])
    assert report.read_text().startswith("Student scores\n")
    assert report.read_text().endswith("\nCas | Claes | 2 | 20.0\n")
    assert list(report.parent.glob("[!.]*")) == [report]


@pytest.mark.parametrize(
    "command, output", [("report", "report.md"), ("grades", "grades.csv")]
)
def test_rerun_clears_stale_outputs_for_every_upload(tmp_path, command, output):
    def run_and_list_outputs(**files: bytes) -> set[str]:
        source = write_files(
            tmp_path / "in", {f"{name}.csv": files[name] for name in files}
        )
        main([command, source, str(tmp_path / "out")])
        paths = [
            p for n in (output, "reason.json", "export.csv") for p in tmp_path.rglob(n)
        ]
        names = (
            str(path.relative_to(tmp_path / "out"))
            for path in paths
            if path.read_bytes()
        )
        return {re.sub(r"\w+=|quarantine/", "", name) for name in names}

    run_and_list_outputs(a=FULL_EXPORT, b=MALFORMED_EXPORT, c=MALFORMED_EXPORT)
    assert run_and_list_outputs(a=MALFORMED_EXPORT, b=FULL_EXPORT, c=b"\xff") == {
        f"b.csv/{output}",
        "bad_record/a.csv/export.csv",
        "bad_record/a.csv/reason.json",
        "not_utf8/c.csv/export.csv",
        "not_utf8/c.csv/reason.json",
    }


def test_stored_exams_are_reported_with_charts(tmp_path):
    source = write_files(tmp_path / "in", {"2024/maths.CSV": FULL_EXPORT})
    store = tmp_path / "store"
    main(["load", source, str(store), "--cut", "55"])
    main(
        ["load", write_files(tmp_path / "later", {"other.csv": export(BO)}), str(store)]
    )
    main(["compact", str(store)])
    options = [
        "--exam-id",
        "2024/maths.CSV",
        "--plot",
        "--sections",
        "test-title",
        "units",
    ]
    main(["report-store", str(store), str(tmp_path), *options])

    folder = tmp_path / "exam_id=2024%2Fmaths.CSV"
    assert list(tmp_path.glob("exam_id=*")) == [folder]
    images = dict(
        re.findall(r"!\[(.*)]\((.*)\)", read_partitioned_document(folder, "report"))
    )
    assert list(images) == ["Student score", "Algebra"]
    svg = ElementTree.parse(folder / images["Algebra"]).getroot()
    assert (
        " ".join(filter(str.strip, svg.itertext()))
        == "Algebra 0 First 3 1 0 Second 3 2 4"
    )
    header, *rows = read_csv(folder / "charts.csv")
    histogram = [row[header.index("n")] for row in rows if row[0] == "student_score"]
    assert histogram == list("0010010001")


def test_out_of_range_cut_score_is_rejected(tmp_path):
    source = write_files(tmp_path / "in", {"maths.csv": FULL_EXPORT})
    with pytest.raises(ValueError, match="between 0 and 100"):
        main(["grades", source, str(tmp_path / "out"), "--cut", "100"])


def test_grade_list_is_sorted_by_position(tmp_path):
    source = write_files(tmp_path / "in", {"maths.csv": export(BO, ADA)})
    main(["grades", source, str(tmp_path), "--cut", "55"])
    header, *rows = read_csv(tmp_path / "exam_id=maths.csv" / "grades.csv")
    records = [dict(zip(header, row)) for row in rows]
    assert [(row["first_name"], row["grade"], row["passed"]) for row in records] == [
        ("Ada", "10.0", "true"),
        ("Bo", "5.5", "true"),
    ]


def test_roster_round_trips_and_is_header_only_for_emptied_exam(tmp_path):
    names = [' A, "B" ', "two\r\nlines", "#hash", "back\\slash", "\rreturn", ""]
    attempts = [
        (f"00{number}", name, name, *ADA[3:]) for number, name in enumerate(names)
    ]
    command = [
        "roster",
        str(tmp_path / "in"),
        str(tmp_path),
        "--mail-domain",
        "school.example",
    ]
    roster = tmp_path / "exam_id=maths.csv" / "roster.csv"
    header = ["Voornaam", "Achternaam", "Sleutelcode", "Email"]

    write_files(tmp_path / "in", {"maths.csv": export(*attempts)})
    main(command)
    expected = [
        [name, name, f"KEY{id_}", f"{id_}@school.example"] for id_, name, *_ in attempts
    ]
    assert read_csv(roster) == [header, *expected]

    write_files(tmp_path / "in", {"maths.csv": export()})
    main(command)
    assert read_csv(roster) == [header]


def test_rejected_files_are_quarantined_unchanged(tmp_path):
    latin1_export = FULL_EXPORT.replace(b"Ada", b"Ad\xe9")
    files = {
        "good.csv": FULL_EXPORT,
        "cut.csv": MALFORMED_EXPORT,
        "latin.csv": latin1_export,
    }
    main(["validate", write_files(tmp_path / "in", files), str(tmp_path)])
    quarantined = {
        "/".join(path.parts[-2:]): path for path in tmp_path.glob("quarantine/*/*")
    }
    assert {
        name: (folder / "export.csv").read_bytes()
        for name, folder in quarantined.items()
    } == {
        "verdict=bad_record/upload_id=cut.csv": MALFORMED_EXPORT,
        "verdict=not_utf8/upload_id=latin.csv": latin1_export,
    }
    reason = json.loads(
        (
            quarantined["verdict=not_utf8/upload_id=latin.csv"] / "reason.json"
        ).read_text()
    )
    assert (reason["file_name"], reason["verdict"]) == ("latin.csv", "not_utf8")


def test_convert_deduplicates_uploads_by_content_digest(tmp_path):
    first = {"upload_id": 1, "csv_bytes": FULL_EXPORT, "sections": ["units", "plot"]}
    second = {
        "upload_id": 2,
        "exam_id": 9,
        "csv_bytes": FULL_EXPORT,
        "sections": ["item-type"],
    }
    other = {"upload_id": 3, "csv_bytes": export(ADA), "sections": ["units"]}
    folder = tmp_path / "out" / f"digest={md5(FULL_EXPORT).hexdigest()}"

    main(
        [
            "convert",
            write_warehouse(tmp_path / "a", uploads=[first, other]),
            str(folder.parent),
        ]
    )
    assert (folder / "export.csv").read_bytes() == FULL_EXPORT
    assert (folder / "report.md").read_text().startswith("Units")
    assert list(tmp_path.glob("out/*/charts.csv")) == [folder / "charts.csv"]
    charts = list(folder.glob("chart*"))
    assert len(charts) == 2 and all(path.read_bytes() for path in charts)
    (folder / "chart-mine.svg").write_text("my own")

    main(
        [
            "convert",
            write_warehouse(tmp_path / "b", uploads=[first, second]),
            str(folder.parent),
        ]
    )
    assert (folder / "report.md").read_text().startswith("Item types")
    assert len(list(tmp_path.glob("out/*/export.csv"))) == 2
    assert not any(path.read_bytes() for path in charts)
    assert (folder / "chart-mine.svg").read_text() == "my own"


@pytest.mark.parametrize("command, store", [("load", "."), ("watch", "store")])
def test_input_files_are_not_skipped_or_merged(spark, tmp_path, command, store):
    names = ["_resit.csv", "_old/x.csv", ".hidden.csv", "m.csv", "m.CSV"]
    files = {
        name: export(*[ADA] * n_attempts) for n_attempts, name in enumerate(names, 1)
    }
    main(
        [
            command,
            write_files(tmp_path / "in", files | {"zero.csv": b""}),
            str(tmp_path / "out"),
        ]
    )
    totals_df = compute_reconciliation_totals(
        ExamStore(spark, str(tmp_path / "out" / store)).read()
    )
    assert dict(totals_df.select("upload_id", "n_responses").collect()) == dict(
        zip(names, (3, 6, 9, 12, 15))
    )
    (rejected,) = tmp_path.glob("out/quarantine/*/*")
    assert rejected.parts[-2:] == ("verdict=empty", "upload_id=zero.csv")


def test_non_utf8_input_requires_encoding_option(spark, tmp_path):
    # Exports with a synthetic name in Windows-1252, and with a byte undefined in that encoding.
    cp1252_export = FULL_EXPORT.replace(b"Ada", "Žoë €".encode("windows-1252"))
    files = {
        "old.csv": cp1252_export,
        "odd.csv": cp1252_export.replace(b"Bo", b"\x81"),
        "cut.csv": cp1252_export + b'"105',
    }
    source = write_files(tmp_path / "in", files)
    main(["recover", source, str(tmp_path / "strict")])
    assert len(list(tmp_path.glob("strict/quarantine/verdict=not_utf8/*"))) == 3
    for command in ("load", "recover"):
        main([command, source, str(tmp_path / "store"), "--encoding", "windows-1252"])
        candidates_df = ExamStore(spark, str(tmp_path / "store")).read().candidates
        assert sorted(row.first_name for row in candidates_df.collect()) == [
            "Bo",
            "Cas",
            "Dee",
            "Žoë €",
        ]
    quarantined = {
        path.read_bytes() for path in tmp_path.glob("store/quarantine/*/*/export.csv")
    }
    assert quarantined == {files["odd.csv"], files["cut.csv"]}


@pytest.fixture
def only_row(capsys):
    """Return a function that runs a command and parses the single row it prints."""

    def run(command: list[str]) -> dict[str, str]:
        capsys.readouterr()
        main(command)
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        header, row = ([cell.strip() for cell in line.split("|")] for line in lines)
        return dict(zip(header, row))

    return run


def test_monitor_and_upsert_ingest_new_files(tmp_path, only_row):
    for row_no in (1, 2):
        row = {
            "row_no": row_no,
            "candidate_id": "7",
            "item_id": "Q",
            "response": "text",
        }
        for table in ("attempts", "responses"):
            write_table(
                tmp_path / f"{table}.parquet" / f"{row_no}.parquet", table, [row]
            )
        progress = only_row(
            ["monitor", "marking-progress", str(tmp_path), str(tmp_path / "m")]
        )
        candidate = only_row(["upsert", str(tmp_path), str(tmp_path / "u")])
        assert progress["n_waiting"] == candidate["row_no"] == str(row_no)


def test_watch_loads_previously_empty_file(tmp_path, only_row):
    command = [
        "watch",
        write_files(tmp_path / "in", {"b.csv": b""}),
        str(tmp_path / "out"),
    ]
    assert only_row(command)["status"] == "rejected"
    write_files(tmp_path / "in", {"b.csv": FULL_EXPORT})
    expected = {
        "path": "b.csv",
        "n_versions": "2",
        "status": "current",
        "n_responses": "12",
    }
    assert only_row(command).items() >= expected.items()
    assert (
        only_row(["compact", command[-1], "--job", "watch"]).items() >= expected.items()
    )
    main(
        ["report-store", command[-1], str(tmp_path), "--watched", "--sections", "units"]
    )
    assert read_partitioned_document(tmp_path / "exam_id=b.csv", "report").endswith(
        "Algebra | 2 | 53.3\n"
    )
