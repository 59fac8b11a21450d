"""Tests for the physical plans of batch queries under key skew."""

import re

import pytest

from shoppulse.plans import items, logins, marketing, orders, traffic, urls
from tests.awkward import make_tables, write_tables
from tests.support import executed_plan

LAZY_PLANS = [
    items.hot_items,
    items.hot_items_sql_job,
    items.hot_items_by_category,
    items.hot_items_without_fraud,
    items.next_viewed_items,
    items.purchase_funnel,
    traffic.unique_visitors_running,
    traffic.sliding_unique_visitors,
    traffic.traffic_rollup,
    urls.url_view_counts,
    urls.hot_pages,
    marketing.province_ad_clicks,
    marketing.install_attribution,
    marketing.ad_fraud_geo_rollup,
    logins.login_fail_bursts,
    logins.login_fail_incidents,
    logins.login_takeover_suspects,
    orders.open_orders_backlog,
    orders.order_settlement,
    orders.pay_receipt_interval_join,
    orders.reconcile_payments,
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("tables"), make_tables()))


@pytest.mark.parametrize("plan", LAZY_PLANS, ids=lambda plan: plan.__name__)
def test_plan_stays_distributed_and_in_jvm(plan, tables, tiny_pieces, side_by_side):
    def check(spark, plan):
        forbidden_pattern = "Python|Pandas|Cartesian|NestedLoop|SinglePartition"
        assert re.findall(forbidden_pattern, executed_plan(plan(spark, tables))) == []

    side_by_side(check)


@pytest.mark.parametrize("plan", [items.hot_items, items.hot_items_sql_job])
def test_hot_items_uses_filter_pushdown_column_pruning_and_partial_limit(
    spark, tables, plan
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan_text = executed_plan(plan(session, tables))
    assert "EqualTo(behavior,pv)" in plan_text
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan_text
    )
    assert "row_number(), 5, Partial" in plan_text
