"""Plan shape: pushed filters, pruned scans, no Python evaluation, no wallet-level single task."""

from __future__ import annotations

import contextlib
import io

import pytest

from chainpulse.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The physical plan tree; only the final plan once a query has run."""
    return df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]


def plan_details(df) -> str:
    """The physical plan as ``explain("formatted")`` prints it, with untruncated node arguments."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_distribution_filter_reaches_the_scan(spark, sf0001):
    text = plan_details(reports.token_totals(spark, sf0001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for col in ("contract_address", "tx_from", "tx_to"):
        assert f"EqualTo({col}," in pushed
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("block_hash", "topic0", "topic3", "tx_index", "block_time"):
        assert unused not in schema


@pytest.mark.parametrize("name", ["token_totals", "holder_distribution", "monthly_activity", "wallet_token_totals"])
def test_token_reports_remove_copies_without_sorting(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    assert "HashAggregate" in text and "SortAggregate" not in text


@pytest.mark.parametrize(
    "name",
    [
        "token_totals",
        "holder_distribution",
        "holder_leaderboard",
        "daily_wallet_growth",
        "total_wallets",
        "nft_balances",
        "net_token_balances",
        "nft_id_holders",
        "exchange_first_deposit_delay_daily",
        "holder_rank_history",
    ],
)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_monthly_issuance_stays_in_the_jvm(spark, sf0001):
    text = plan_text(reports.monthly_issuance(spark, sf0001, as_of="2025-01-15"))
    assert not any(node in text for node in PYTHON_NODES)


def test_leaderboard_ranks_within_value_ranges(spark, sf0001):
    df = reports.holder_leaderboard(spark, sf0001)
    df.collect()
    text = plan_text(df)
    assert "hashpartitioning(_range" in text
    # The only single-partition exchange feeds the per-range offsets, never wallet rows.
    singles = [line for line in text.splitlines() if "SinglePartition" in line]
    assert len(singles) <= 1


def test_first_days_are_combined_before_the_shuffle(spark, sf0001):
    text = plan_text(reports.daily_wallet_growth(spark, sf0001))
    assert "partial_min" in text


def test_rank_history_has_no_single_task_ranking(spark, sf0001):
    df = reports.holder_rank_history(spark, sf0001)
    df.collect()
    text = plan_text(df)
    # Every month is ranked within its value ranges; no exchange gathers one partition.
    assert "SinglePartition" not in text
    assert any("hashpartitioning(" in line and "_range" in line and "calendar_month" in line for line in text.splitlines())


def test_ledger_sums_combine_before_the_shuffle(spark, sf0001):
    text = plan_text(reports.net_token_balances(spark, sf0001))
    assert "partial_sum" in text
    assert "Generate inline" in text
