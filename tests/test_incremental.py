"""Streams resumed from checkpoints, idempotent merges and validating loaders."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainpulse.plans import reports
from chainpulse.sources import incremental, loaders, scan_logs, scan_transactions
from chainpulse.streaming import core
from chainpulse.streaming import jobs as streams

from . import golden as G


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def split_table(src_dir: str, name: str, dst_dir: str, parts: int) -> list[str]:
    """Cut a table file into consecutive part files (file order kept); returns their paths."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def _staged(odd, tmp_path, names, parts=4):
    """All parts of each table under one folder, and a second folder that gets only the first half."""
    full = tmp_path / "full"
    half = tmp_path / "half"
    for name in names:
        paths = split_table(odd, name, str(full), parts)
        os.makedirs(half / f"{name}.parquet", exist_ok=True)
        for p in paths[: parts // 2]:
            os.link(p, half / f"{name}.parquet" / os.path.basename(p))
    return str(full), str(half)


def _add_rest(full, half, names):
    for name in names:
        for p in sorted(os.listdir(os.path.join(full, f"{name}.parquet"))):
            target = os.path.join(half, f"{name}.parquet", p)
            if not os.path.exists(target):
                os.link(os.path.join(full, f"{name}.parquet", p), target)


@pytest.mark.parametrize(
    "stream, batch, tables",
    [
        ("stream_token_totals", "token_totals", ["logs"]),
        ("stream_daily_new_wallets", "daily_new_wallets", ["chain_transactions"]),
        ("stream_daily_transactions", "failed_tx_rate_daily", ["chain_transactions"]),
        ("stream_nft_balances", "nft_balances", ["transfer_single", "transfer_batch"]),
        ("stream_hourly_fees", "hourly_fee_stats", ["chain_transactions"]),
        ("stream_token_transfers_sink", "token_transfers", ["logs"]),
    ],
)
def test_stream_resumes_from_checkpoint(spark, odd, tmp_path, stream, batch, tables):
    full, half = _staged(odd, tmp_path, tables)
    state = str(tmp_path / "state")
    run = getattr(streams, stream)
    run(spark, half, state, max_files_per_trigger=1).collect()
    _add_rest(full, half, tables)
    got = run(spark, half, state, max_files_per_trigger=1)
    want = getattr(reports, batch)(spark, full)
    cols = [c for c in got.columns if c in want.columns]
    assert bag(got, cols) == bag(want, cols)


@pytest.mark.parametrize("stream, batch, table", [("stream_token_totals", "token_totals", "logs"), ("stream_daily_new_wallets", "daily_new_wallets", "chain_transactions")])
def test_stream_stores_its_result_each_batch_and_merges_old_changes(spark, odd, tmp_path, monkeypatch, stream, batch, table):
    monkeypatch.setattr(core, "MERGED_EVERY", 2)
    full, half = _staged(odd, tmp_path, [table], parts=6)
    state = str(tmp_path / "state")
    run, want = getattr(streams, stream), getattr(reports, batch)
    run(spark, half, state, max_files_per_trigger=1)
    stored = lambda n: bag(spark.read.parquet(f"{state}/result/batch_id={n}"))
    assert stored(2) == bag(want(spark, half)) != stored(0)
    _add_rest(full, half, [table])
    run(spark, half, state, max_files_per_trigger=1)
    assert stored(5) == bag(want(spark, full))
    if stream == "stream_token_totals":  # its batches need no table of wallets
        assert not os.path.exists(f"{state}/table")
    else:
        assert sorted(os.listdir(f"{state}/table/merged=true")) == ["batch_id=1", "batch_id=3", "batch_id=5"]
        assert "batch_id=3" not in os.listdir(f"{state}/table/merged=false")


def test_a_stream_without_a_matching_log_gives_an_empty_table(spark, tmp_path):
    folder = G.write_tables(spark, str(tmp_path / "chain"), logs=[{**row, "tx_to": G.OTHER} for row in G.log_rows()])
    got = streams.stream_token_transfers_sink(spark, folder, str(tmp_path / "state"))
    assert got.collect() == [] and got.columns == reports.token_transfers(spark, folder).columns


def _slices(df, n):
    numbered = df.withColumn("_id", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in numbered.select("_id").collect())
    cuts = [ids[len(ids) * i // n] for i in range(n)] + [ids[-1] + 1]
    return [numbered.where((F.col("_id") >= lo) & (F.col("_id") < hi)).drop("_id") for lo, hi in zip(cuts, cuts[1:])]


def test_token_transfer_merge_is_idempotent_and_survives_a_failed_merge(spark, odd, tmp_path):
    root = str(tmp_path / "transfers")
    slices = _slices(scan_logs(spark, odd), 3)
    incremental.merge_token_transfers(spark, root, slices[0])
    # A merge that died after writing its data but before committing leaves nothing visible.
    incremental.VersionedTable(spark, root).write(slices[1].limit(5).select("block_number"), "transfers")
    for batch in slices[1:] + [slices[0]]:
        got = incremental.merge_token_transfers(spark, root, batch)
    assert bag(got) == bag(reports.token_transfers(spark, odd))


def test_first_seen_merge_matches_whole_table(spark, odd, tmp_path):
    root = str(tmp_path / "first_seen")
    slices = _slices(scan_transactions(spark, odd), 3)
    for batch in slices + [slices[1]]:
        got = incremental.merge_wallet_first_seen(spark, root, batch)
    tx = scan_transactions(spark, odd)
    want = tx.groupBy(F.col("from").alias("wallet")).agg(
        F.min("block_time").alias("first_time"),
        F.to_date(F.min("block_time")).alias("first_date"),
        F.max("block_time").alias("last_time"),
        F.count_distinct("hash").alias("tx_count"),
    )
    assert bag(got) == bag(want, got.columns)


def test_holder_balance_merge_matches_whole_table(spark, odd, tmp_path):
    root = str(tmp_path / "balances")
    slices = _slices(scan_logs(spark, odd), 4)
    for batch in slices + [slices[2]]:
        got = incremental.merge_holder_balances(spark, root, batch)
    want = reports.token_transfers(spark, odd).groupBy(F.col("to_user_wallet").alias("wallet")).agg(
        F.sum("lxp_quantity").cast("decimal(38,0)").alias("total_lxp"), F.count(F.lit(1)).alias("logs")
    )
    assert bag(got) == bag(want)


def test_merge_reads_only_the_days_of_its_batch(spark, odd, tmp_path):
    root = str(tmp_path / "transfers")
    logs = scan_logs(spark, odd)
    merged = incremental.merge_token_transfers(spark, root, logs)
    day = merged.agg(F.max("block_date")).first()[0]
    searched = incremental.on_days_of(logs.where(F.col("block_date") == day), "block_date", merged)
    read = {row[0].split("block_date=")[1].split("/")[0] for row in searched.select(F.input_file_name()).distinct().collect()}
    assert read == {str(day)}
    plan = searched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*block_date", plan)


def test_parts_are_combined_after_many_merges(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_PARTS", 3)
    root = str(tmp_path / "balances")
    slices = _slices(scan_logs(spark, odd), 4)
    for batch in slices:
        got = incremental.merge_holder_balances(spark, root, batch)
    table = incremental.VersionedTable(spark, root)
    assert [[p.tier for p in table.parts[kind]] for kind in ("balances", "transfers")] == [[1, 0]] * 2
    assert bag(got) == bag(incremental.merge_holder_balances(spark, str(tmp_path / "at-once"), scan_logs(spark, odd)))


def test_a_merge_fails_if_another_one_was_faster(spark, tmp_path):
    tables = [incremental.VersionedTable(spark, str(tmp_path)) for _ in range(2)]
    tables[0].commit(incremental.Part("transfers", "one"))
    with pytest.raises(FileExistsError):
        tables[1].commit(incremental.Part("transfers", "other"))
    assert [p.folder for p in incremental.VersionedTable(spark, str(tmp_path)).parts["transfers"]] == ["one"]


def test_a_merge_that_dies_while_it_commits_blocks_nothing(spark, odd, tmp_path):
    """What it leaves behind is made up here: a draft with half a line, and an empty folder."""
    root = str(tmp_path / "transfers")
    slices = _slices(scan_logs(spark, odd), 2)
    incremental.merge_token_transfers(spark, root, slices[0])
    (tmp_path / "transfers" / "_commits" / ".draft").write_text('{"version": 1, "kind": "transf')
    (tmp_path / "transfers" / "_commits" / "version=1").mkdir()
    got = incremental.merge_token_transfers(spark, root, slices[1])
    assert bag(got) == bag(reports.token_transfers(spark, odd))


def test_log_loader_quarantines_and_is_repeatable(spark, tmp_path):
    rows = G.log_rows()
    bad_length = dict(rows[0], block_number=1, tx_from=b"\x01" * 19)
    bad_date = dict(rows[1], block_number=2, block_date=rows[1]["block_date"].replace(day=1))
    copy = dict(rows[2])
    raw = G.write_tables(spark, str(tmp_path / "raw"), logs=rows + [bad_length, bad_date, copy])
    out = str(tmp_path / "clean")
    first = loaders.load_logs(spark, raw, out)
    assert first.count() == len(rows)
    before = bag(first)
    reasons = sorted(r[0] for r in loaders.quarantine(spark, out, "logs").select("reason").collect())
    assert reasons == ["block_date is not the UTC date of block_time", "tx_from is not 20 bytes"]
    again = loaders.load_logs(spark, raw, out)
    assert bag(again) == before
    days = [p for p in os.listdir(out + "/logs.parquet") if p.startswith("block_date=")]
    assert len(days) == len({r["block_date"] for r in rows})
    assert all(sum(f.endswith(".parquet") for f in os.listdir(f"{out}/logs.parquet/{d}")) == 1 for d in days)


def test_loaders_accept_empty_and_wholly_rejected_tables(spark, tmp_path):
    broken = [dict(r, hash=b"short") for r in G.tx_rows()]
    raw = G.write_tables(spark, str(tmp_path / "raw"), logs=[], prices=[], chain_transactions=broken)
    out = str(tmp_path / "clean")
    assert loaders.load_logs(spark, raw, out).count() == loaders.load_prices(spark, raw, out).count() == 0
    assert loaders.load_transactions(spark, raw, out).count() == 0
    assert loaders.quarantine(spark, out, "chain_transactions").count() == len(broken)


def test_reports_on_loaded_tables_equal_those_on_raw_ones(spark, odd, tmp_path):
    written = {r.report: r for r in reports.refresh_reports(spark, odd, str(tmp_path), as_of="2025-01-15").collect()}
    assert set(written) == set(reports.REPORTS)
    for name in ("token_totals", "holder_leaderboard", "total_wallets"):
        assert bag(spark.read.parquet(written[name].path)) == bag(getattr(reports, name)(spark, odd))


def test_transaction_and_price_loaders(spark, tmp_path):
    txs = G.tx_rows()
    bad = dict(txs[0], hash=b"\x01" * 31)
    prices = G.price_rows()
    odd_minute = dict(prices[0], minute=prices[0]["minute"].replace(second=5))
    bad_price = dict(prices[1], price=float("nan"))
    raw = G.write_tables(spark, str(tmp_path / "raw"), chain_transactions=txs + [bad, txs[1]], prices=prices + [prices[0], odd_minute, bad_price])
    t = loaders.load_transactions(spark, raw, str(tmp_path / "tx"))
    assert t.count() == len(txs)
    p = loaders.load_prices(spark, raw, str(tmp_path / "prices"))
    # The repeated row is dropped; the off-minute and NaN rows go to quarantine.
    assert p.count() == len(prices)
    reasons = sorted(r[0] for r in loaders.quarantine(spark, str(tmp_path / "prices"), "prices").select("reason").collect())
    assert reasons == ["minute is not a whole minute", "price is not finite and positive"]
