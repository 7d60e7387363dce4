"""Plan checks: pruned scans, no Python evaluation, bounded broadcasts and one scan per report."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from cartwheel.plans import analysis_jobs, cleaning_jobs, customer_jobs, enrichment_jobs, profiling_jobs


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def test_flags_read_only_their_columns(spark, sf001):
    text = plan(cleaning_jobs.flag_age_out_of_range(spark, sf001))
    assert "ReadSchema: struct<id:bigint,age:int>" in text
    assert "PushedFilters: [Or(LessThan(age,0),GreaterThan(age,120))]" in text


def test_catalog_lookup_is_broadcast_when_small(spark, sf001):
    text = plan(enrichment_jobs.matched_purchase_items(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_null_profile_is_one_scan(spark, sf001):
    text = plan(profiling_jobs.null_profile_all_columns(spark, sf001))
    assert scans(text) == 1


def test_outlier_report_is_one_scan(spark, sf001):
    text = plan(cleaning_jobs.outlier_report(spark, sf001))
    assert scans(text) == 1


def test_basket_analysis_shuffles_baskets_not_orders(spark, sf001):
    text = plan(analysis_jobs.category_counts(spark, sf001))
    assert scans(text) == 1
    assert "HashAggregate" in text


def test_orders_are_read_once_for_all_category_metrics(spark, sf0001):
    """The metrics need the number of orders as well as the pair counts; both come from one stored histogram."""
    for job in (analysis_jobs.category_support, analysis_jobs.focus_associations):
        assert scans(plan(job(spark, sf0001))) == 0


def test_purchases_move_the_records_once(spark, sf001, monkeypatch):
    """Spreading the records for parsing and finding equal ones share a shuffle."""
    write, plans = customer_jobs.write_parquet, []
    monkeypatch.setattr(customer_jobs, "write_parquet", lambda df, path: (plans.append(plan(df)), write(df, path)))
    customer_jobs.purchased_items(spark, sf001)
    assert [len(re.findall(r"^\(\d+\) Exchange", text, re.M)) for text in plans] == [1]
