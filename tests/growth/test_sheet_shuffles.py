from gradeloom.plans.items.queries import answer_sheets
from gradeloom.plans.statements import load_statements
from gradeloom.session import MAX_GROUP_ROWS_KEY
from tests.growth.exams import build_small_exam
from tests.support.tables import assert_same_rows, run_sql


def test_sheet_shuffles_exclude_item_metadata(spark, tmp_path, configure, plans):
    configure(MAX_GROUP_ROWS_KEY, 50)
    folder = build_small_exam(spark, tmp_path).folder
    sheets_df = answer_sheets(spark, folder)
    plans.note(sheets_df)
    full_sheet_shuffles = [
        columns
        for columns, keys, _ in plans.shuffles()
        if "response" in columns and not {"_range", "_first"} & keys
    ]
    assert full_sheet_shuffles and not any(
        "item_name" in cols for cols in full_sheet_shuffles
    )
    assert_same_rows(sheets_df, run_sql(folder, load_statements()["answer_sheets"]))
