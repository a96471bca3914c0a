"""Properties of the member profile on the odd tables."""

from pyspark.sql import functions as F

from memberlens.operators.profile import build_member_profile
from memberlens.sources.tables import Sources
from tests.oracle import normalized


def test_one_row_per_member_and_money_adds_up(spark, odd):
    inputs = Sources(spark, odd).profile_inputs()
    profile = build_member_profile(**inputs)
    assert profile.count() == inputs["member"].count() == profile.select("member_id").distinct().count()
    total = profile.agg(F.sum("order_money")).first()[0]
    members = inputs["member"].select(F.col("id").alias("member_id"))
    paid = inputs["sales_order"].join(members, "member_id", "left_semi").agg(F.sum("pay_price")).first()[0]
    assert total == paid


def test_repartitioning_the_inputs_changes_nothing(spark, odd):
    inputs = Sources(spark, odd).profile_inputs()
    base = build_member_profile(**inputs).collect()
    shuffled = {name: df.repartition(7, F.rand(seed=3)) for name, df in inputs.items()}
    assert normalized(build_member_profile(**shuffled).collect()) == normalized(base)
