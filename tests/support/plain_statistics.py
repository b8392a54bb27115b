"""Brute-force reference implementations of the iterative and approximate analyses."""

from collections import defaultdict
from itertools import combinations
from statistics import correlation

import numpy as np

from gradeloom.export_format import CHOICE_ITEM_TYPES
from tests.support.plain_exports import stored_exams


def distinct_responses(folder: str) -> list[dict]:
    """Inner-join responses to their questions and deduplicate by exam, row number and item."""
    responses_by_key = {}
    for exam_id, exam in stored_exams(folder).items():
        items_by_id = {item["item_id"]: item for item in exam.items}
        for row in exam.responses:
            if row["item_id"] in items_by_id:
                responses_by_key[exam_id, row["row_no"], row["item_id"]] = (
                    items_by_id[row["item_id"]] | row
                )
    return list(responses_by_key.values())


def normalised_responses(folder: str) -> list[dict]:
    """Return distinct responses with positive ``max_points``, adding the score in [0, 1] as ``share``."""
    return [
        row
        | {"share": min(max(float((row["points"] or 0) / row["max_points"]), 0.0), 1.0)}
        for row in distinct_responses(folder)
        if (row["max_points"] or 0) > 0
    ]


def pruned_items(folder: str) -> list[dict]:
    scores_by_exam = defaultdict(lambda: defaultdict(dict))
    for row in distinct_responses(folder):
        if row["marked"]:
            scores_by_exam[row["exam_id"]][row["item_id"]][row["row_no"]] = (
                row["points"] or 0
            )
    results = []
    for exam_id, scores in scores_by_exam.items():
        for iteration in range(1, len(scores) + 1):
            correlations = {
                item_id: _item_rest_correlation(scores, item_id) for item_id in scores
            }
            negative = [
                (corr, item_id)
                for item_id, corr in correlations.items()
                if (corr or 0) < 0
            ]
            if not negative:
                results += [
                    (exam_id, item_id, None, corr)
                    for item_id, corr in correlations.items()
                ]
                break
            corr, item_id = min(negative)
            results.append((exam_id, item_id, iteration, corr))
            del scores[item_id]
    return [
        dict(zip(("exam_id", "item_id", "dropped_in", "item_rest"), row))
        for row in results
    ]


def _item_rest_correlation(scores: dict, item_id: str) -> float | None:
    item_scores = list(scores[item_id].values())
    other_columns = [
        column for other_id, column in scores.items() if other_id != item_id
    ]
    rest_scores = [
        sum(column.get(row_no, 0) for column in other_columns)
        for row_no in scores[item_id]
    ]
    if (
        len(item_scores) < 10
        or len(set(item_scores)) == 1
        or len(set(rest_scores)) == 1
    ):
        return None
    return round(
        correlation(list(map(float, item_scores)), list(map(float, rest_scores))), 9
    )


def similar_pairs(
    folder: str, min_mistakes: int = 8, min_similarity: float = 0.8
) -> list[dict]:
    pairs = []
    for exam_id, exam in stored_exams(folder).items():
        mistakes = defaultdict(set)
        for row in exam.answers:
            is_complete = None not in (
                row["points"],
                row["max_points"],
                row["response"],
            )
            is_choice = row["item_type"] in CHOICE_ITEM_TYPES
            if is_complete and is_choice and row["points"] < row["max_points"]:
                mistakes[row["candidate_id"]].add((row["item_id"], row["response"]))
        eligible_ids = sorted(
            candidate_id
            for candidate_id in mistakes
            if len(mistakes[candidate_id]) >= min_mistakes
        )
        for a, b in combinations(eligible_ids, 2):
            n_shared = len(mistakes[a] & mistakes[b])
            similarity = n_shared / len(mistakes[a] | mistakes[b])
            if similarity >= min_similarity:
                pairs.append(
                    {"exam_id": exam_id, "candidate_a": a, "candidate_b": b}
                    | {"n_shared": n_shared, "similarity": similarity}
                )
    return pairs


def fit_rasch_reference(folder: str) -> dict[tuple[str, str], tuple[int, float]]:
    """Return each Rasch parameter's response count and exp(logit), fitted by full-Hessian Newton."""
    rows = [row for row in normalised_responses(folder) if row["marked"]]
    param_index = {}
    candidate_idx, item_idx = (
        np.array(
            [
                param_index.setdefault((kind, row[f"{kind}_id"]), len(param_index))
                for row in rows
            ]
        )
        for kind in ("candidate", "item")
    )
    observed, logits = np.array([row["share"] for row in rows]), np.zeros(
        len(param_index)
    )
    for _ in range(25):
        expected = 1 / (1 + np.exp(logits[item_idx] - logits[candidate_idx]))
        gradient = logits.copy()
        hessian = np.eye(len(param_index))
        for row_idx, col_idx, sign in (
            (candidate_idx, item_idx, 1),
            (item_idx, candidate_idx, -1),
        ):
            np.add.at(gradient, row_idx, sign * (expected - observed))
            np.add.at(hessian, (row_idx, row_idx), expected * (1 - expected))
            np.add.at(hessian, (row_idx, col_idx), -expected * (1 - expected))
        logits -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    counts = np.bincount(np.concatenate([candidate_idx, item_idx]))
    return {key: (counts[idx], np.exp(logits[idx])) for key, idx in param_index.items()}
