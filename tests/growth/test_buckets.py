from gradeloom.operators import similarity
from tests.growth.exams import build_small_exam
from tests.support import plain_statistics as plain


def test_small_exam_skips_lsh_banding(spark, tmp_path, monkeypatch):
    warehouse = build_small_exam(spark, tmp_path)
    row_counts = []
    real_buckets = similarity._buckets

    def spy_buckets(signatures_df, n_splits):
        row_counts.append(signatures_df.count())
        return real_buckets(signatures_df, n_splits)

    monkeypatch.setattr(similarity, "_buckets", spy_buckets)
    pairs = similarity.similar_answer_sheets(
        warehouse.items, warehouse.responses
    ).collect()
    assert (
        len(set(pairs))
        == len(pairs)
        == len(plain.similar_pairs(warehouse.folder))
        == 66
    )
    assert row_counts == [0]
