"""Tests that iterative analyses match brute-force results and estimates stay within error bounds."""

import random
from collections import defaultdict

import pytest

from gradeloom.operators import similarity
from gradeloom.operators.components import connected_components
from gradeloom.session import MAX_GROUP_ROWS_KEY
from tests.support import plain_statistics as plain
from tests.support.catalogue import QUERIES
from tests.support.tables import read_table, collect_rows, write_warehouse


def assert_quantiles(
    rows: list[dict], key: str, groups: dict, relative_error: float
) -> None:
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.pop(key)]
        assert row.pop("n") == len(values)
        assert list(row.values()) == sorted(row.values())
        for name, estimate in row.items():
            quantile = int(name[1:]) / 100
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + relative_error
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - relative_error
            ) * len(values)


@pytest.fixture(scope="module")
def copying_dir(tmp_path_factory) -> str:
    """Write two exams with six common wrong answers, many near-duplicate sheets and 300 exact copies."""
    rng = random.Random(5)
    item_ids = [f"Q{number}" for number in range(20)]
    originals = [["B"] * 6 + rng.choices("AAAAAABCD", k=14) for _ in range(25)]
    sheets = [originals[0]] * 300
    for original in originals * 6:
        sheets.append(
            [
                rng.choice("ABCD") if rng.random() < 0.08 else answer
                for answer in original
            ]
        )
    questions, responses = [], []
    for exam_id, exam_sheets in ((1, sheets), (2, sheets[-40:])):
        for item_pos, item_id in enumerate(item_ids):
            item = {"exam_id": exam_id, "item_id": item_id}
            questions.append(
                item | dict(item_pos=item_pos, max_points="1", item_type="Eender/of")
            )
            for row_no, sheet in enumerate(exam_sheets):
                response = dict(
                    response=sheet[item_pos], points=str(int(sheet[item_pos] == "A"))
                )
                responses.append(
                    item | response | dict(row_no=row_no, candidate_id=str(row_no))
                )
    responses = [row | {"marked": "Ja"} for row in responses + responses[::7]]
    folder = tmp_path_factory.mktemp("copying")
    return write_warehouse(folder, questions=questions, responses=responses)


def assert_high_pair_recall(actual: list[dict], expected: list[dict]) -> None:
    actual_pairs, expected_pairs = (
        {tuple(row.values()) for row in rows} for rows in (actual, expected)
    )
    assert len(actual_pairs) == len(actual)
    assert actual_pairs <= expected_pairs
    inexact_pairs = {pair for pair in expected_pairs if pair[-1] < 1}
    assert inexact_pairs
    assert expected_pairs - actual_pairs <= inexact_pairs
    assert len(expected_pairs - actual_pairs) <= 0.01 * len(inexact_pairs)


@pytest.mark.parametrize("folder", ["sample_dir", "copying_dir"])
def test_similar_answer_sheets(spark, request, folder):
    folder = request.getfixturevalue(folder)
    actual = collect_rows(QUERIES["similar_answer_sheets"](spark, folder))
    assert_high_pair_recall(actual, plain.similar_pairs(folder))


def test_splitting_and_tiling_oversized_buckets_preserves_recall(
    spark, copying_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "_CROWDED", 1)
    monkeypatch.setattr(similarity, "_TILE_SIZE", 1)
    actual = collect_rows(QUERIES["similar_answer_sheets"](spark, copying_dir))
    assert_high_pair_recall(actual, plain.similar_pairs(copying_dir))


def test_common_wrong_answers_produce_few_false_positive_candidate_pairs(
    spark, monkeypatch
):
    items_df = spark.range(12).selectExpr(
        "1 AS exam_id",
        "string(id) AS item_id",
        "'Eender/of' AS item_type",
        "1 AS max_points",
    )
    responses_df = spark.range(12 * 1500).selectExpr(
        "1 AS exam_id",
        "string(id % 12) AS item_id",
        "string(id div 12) AS candidate_id",
        "substr('AABBBBBCCD', 1 + pmod(xxhash64(id), 10), 1) AS response",
        "int(response = 'A') AS points",
        "true AS marked",
    )
    candidate_pairs = []
    original = similarity._similar_patterns

    def capture_candidate_pairs(pairs_df, *args):
        candidate_pairs.extend(pairs_df.collect())
        return original(pairs_df, *args)

    monkeypatch.setattr(similarity, "_similar_patterns", capture_candidate_pairs)
    n_pairs = similarity.similar_answer_sheets(items_df, responses_df).count()
    assert 0 < len(candidate_pairs) < 2 * n_pairs


def test_connected_components_of_long_chain_star_and_isolated_node(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    configure(MAX_GROUP_ROWS_KEY, 40)
    chain = random.Random(2).sample(range(-500, 500), 1000)
    star = range(1000, 1300)
    edges = [*zip(chain, chain[1:]), *((1150, node) for node in star), (2000, 2000)]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {2000},
        set(star),
        set(chain),
    ]
