"""Tests for column expressions, using exhaustive input grids where possible."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    length,
    lit,
    repeat,
    sequence,
    size,
)

from gradeloom.functions import cells, csv_text
from gradeloom.functions.arithmetic import nearest_whole
from gradeloom.functions.grades import grade_to_points, points_to_grade


@pytest.fixture(scope="module")
def scales(spark):
    """Return all combinations of integer cut percentages (10-99) and maximum points (1-99)."""
    return spark.range(10, 100).selectExpr(
        "double(id) AS cut_pct", "explode(sequence(1, 99)) AS max_points"
    )


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_outputs


def test_points_to_grade_matches_anchor_points_and_clamps(scales):
    cut_pct = scales.cut_pct
    max_points = scales.max_points
    anchors = [lit(-1), lit(0), max_points * cut_pct / 100, max_points, max_points + 1]
    grades_df = scales.select(
        *[points_to_grade(points, max_points, cut_pct) for points in anchors]
    )
    assert grades_df.distinct().collect() == [(1.0, 1.0, 5.5, 10.0, 10.0)]


def test_grade_to_points_inverts_points_to_grade(scales):
    points = col("points")
    cut_pct = scales.cut_pct
    max_points = scales.max_points
    grid_df = scales.withColumn("points", explode(sequence(lit(0), max_points)))
    round_trip = grade_to_points(
        points_to_grade(points, max_points, cut_pct), max_points, cut_pct
    )
    assert grid_df.agg(
        count(round_trip), F.max(F.abs(round_trip - points)) < 1e-7
    ).first() == (454_410, True)


def test_grade_is_null_for_missing_or_invalid_inputs(spark):
    df = spark.sql(
        "VALUES (NULL, 9, 55D), (1, NULL, 55), (1, 0, 55), (1, -9, 55), (1, 9, NULL)"
    )
    assert df.agg(count(points_to_grade(*map(col, df.columns)))).first()[0] == 0


def test_number_parsing(check):
    valid = {
        "7": "7",
        " +2,5 ": "2.5",
        "-0.00005": "-0.0001",
        "99999999,99995": "100000000",
    }
    invalid = [
        "",
        " ",
        "-",
        ":",
        "1,",
        ",5",
        "1 2",
        "1e3",
        "1,0,0",
        "123456789",
        "1\n",
        "٣",
        None,
    ]
    check(cells.number, {text: Decimal(value) for text, value in valid.items()})
    check(cells.number, dict.fromkeys(invalid))


def test_cut_score_parsing(check):
    invalid = ["55,5", "55%", "0", "100", "-5", "99.99996", "", None]
    check(cells.typed_cut, {" 55 ": 55.0, "66.7": 66.7} | dict.fromkeys(invalid))


def test_nearest_whole_rounds_half_to_even(check):
    check(nearest_whole, {4.5: 4, 5.5: 6, 6.5: 6, 6.51: 7, None: None}, "double")


def test_large_cells_and_files_do_not_overflow_stack(spark):
    cell = concat(lit('7,"'), repeat(lit('a""\n,'), 300_000), lit('"\n'))
    text = concat(cell, repeat(lit('8,"b"\r\n'), 300_000))
    records = csv_text.split_records(text)
    result_df = spark.range(1).select(
        csv_text.all_records_valid(text, lit(2), lit(1)),
        size(records),
        length(csv_text.unescape(csv_text.split_cells(records[0])[1])),
    )
    assert result_df.first() == (True, 300_001, 1_200_000)
