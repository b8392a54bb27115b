from gradeloom.models import profiles
from gradeloom.session import shuffle_partitions
from tests.growth.exams import build_small_exam


def test_dedup_partition_count_scales_with_input_size(
    spark, tmp_path, few_rows_per_task, plans
):
    warehouse = build_small_exam(spark, tmp_path)
    plans.note(profiles.compute_response_features(warehouse.items, warehouse.responses))
    ((keys, n_partitions),) = [
        (keys, n) for _, keys, n in plans.shuffles() if "row_no" in keys
    ]
    assert keys == {"exam_id", "row_no"} and n_partitions > shuffle_partitions(spark)
