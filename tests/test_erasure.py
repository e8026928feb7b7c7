"""Test the shuffle behaviour of card erasure, using synthetic card numbers."""

from farelake.jobs.erasure import erase_cards
from farelake.jobs.silver import merge_landed
from farelake.plans.bronze import union_feeds
from farelake.plans.run import Run
from farelake.schemas import SILVER
from tests.compare import recorded_plans, collect_sorted_rows, count_shuffles
from tests.datasets import tap


def test_erasure_nulls_card_numbers_without_shuffling_taps(spark, warehouse, dataset):
    feeds = dataset(bus_taps=[tap("a"), tap("b", card_number_var="002")]).feeds()
    merge_landed(warehouse, union_feeds(feeds), Run("1"))
    with recorded_plans(spark) as plans:
        erase_cards(warehouse, spark.sql("SELECT '001' AS card_number_var"))
    assert count_shuffles("balance_after_int", plans) == 0
    cards_df = warehouse.read(SILVER).select("uuid", "card_number_var")
    assert collect_sorted_rows(cards_df) == [("a", None), ("b", "002")]
