"""Proofs of holdings against a tree that is built level by level."""

from hashlib import sha256

import pytest
from chainpulse.plans import movements, reports


def tree_root(level):
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        level = [sha256(b"".join(sorted(pair))).digest() if len(pair) == 2 else pair[0] for pair in pairs]
    return level[0]


def assert_proven(rows, holdings):
    """``holdings``: tokens by wallet."""
    leaves = {wallet: sha256(wallet + tokens.to_bytes(32, "big")).digest() for wallet, tokens in holdings.items()}
    root = tree_root([leaves[wallet] for wallet in sorted(leaves)])
    assert {bytes(r.wallet): (int(r.tokens), bytes(r.leaf)) for r in rows} == {w: (holdings[w], leaves[w]) for w in holdings}
    for row in rows:
        found = bytes(row.leaf)
        for partner in row.proof:
            found = sha256(min(found, bytes(partner)) + max(found, bytes(partner))).digest()
        assert found == root == bytes(row.root)
    assert max(len(r.proof) for r in rows) == (len(holdings) - 1).bit_length()


def test_every_holder_of_the_leaderboard_is_proven(spark, sf001):
    holdings = {bytes(r.wallet): int(r.LXP or 0) for r in reports.holder_leaderboard_fixed20(spark, sf001).collect() if r.wallet is not None}
    assert_proven(movements.holding_proofs(spark, sf001).collect(), holdings)
