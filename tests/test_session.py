"""Steps that jobs store in the shared folder on their way."""

import os

from chainpulse.plans import movements, reports
from chainpulse.session import shared_dir, temporary_steps, write_step


def test_no_step_is_left_behind(spark, sf0001, tmp_path):
    """Rankings, graphs and trails store steps on their way; only the results remain."""
    before = set(os.listdir(shared_dir(spark)))
    with temporary_steps(spark) as made:
        for job in (reports.holder_leaderboard, reports.wallet_clusters, reports.wallet_pagerank, movements.recipient_funding_roots):
            job(spark, sf0001).write.parquet(str(tmp_path / job.__name__))
        assert made
        _, kept = write_step(spark.range(3), "kept")
        made.discard(kept)
    assert set(os.listdir(shared_dir(spark))) - before == {os.path.basename(kept)}
