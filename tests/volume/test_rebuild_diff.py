from ordermart.jobs.rebuild_diff import _diff_table
from ordermart.plans.mart import StoredMart
from ordermart.schemas import FACT_PAYMENTS


def test_diff_casts_values_to_string_only_after_join(messy_lake):
    diff_df = _diff_table(FACT_PAYMENTS, StoredMart(messy_lake), StoredMart(messy_lake))
    plan = diff_df._jdf.queryExecution().optimizedPlan().toString()
    post_join_plan, pre_join_plan = plan.split("Join FullOuter")
    assert "as string" in post_join_plan and "as string" not in pre_join_plan
    assert diff_df.isEmpty()
