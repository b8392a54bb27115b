from gradeloom.models import rasch
from tests.growth.exams import N_ITEMS, N_PEOPLE, build_small_exam


def test_iterations_do_not_broadcast_parameters(spark, tmp_path, plans):
    warehouse = build_small_exam(spark, tmp_path)
    estimates_df = rasch.calibrate(warehouse.items, warehouse.responses, tolerance=0.5)
    update_plans = [
        plan for plan in plans if "difficulties" in plan or "abilities" in plan
    ]
    assert estimates_df.count() == N_ITEMS + N_PEOPLE
    assert len(update_plans) > 4 and not any(
        "BroadcastExchange" in plan for plan in update_plans
    )
