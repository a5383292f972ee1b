"""Parameters of the analytics jobs.

Every address, unit and tier bound that the reports depend on lives in one frozen
dataclass, so the same job code can be pointed at another token, collection or
set of exchanges without editing any query.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ChainConfig:
    """Addresses (hex, without 0x) and units used by the token, badge and wallet reports."""

    # Token whose distribution is analysed, and its display label.
    token: str = "4a889c9f2a0d8e92d0509b7036fa460e609a8bf2"
    token_label: str = "LXP"
    # Distribution path: transactions sent by the deployer to the drop executor.
    deployer: str = "5b4e3ba450dd76c44cff9c6780f238b3532889dc"
    executor: str = "5277ce41e0890d1307683b331db6b6e67bd86fc2"
    # Multi-token (badge) collection whose net holdings are ranked.
    nft: str = "41339a6d3bc7e69daa46644e2ae2ec5ca5f07956"
    # Exchange deposit addresses, in report column order.
    exchanges: tuple[tuple[str, str], ...] = (
        ("okx", "835c91ec7f43e1610581b4f691fbda3739d29a07"),
        ("bybit", "77ae7ae85d3a550b1d3c50980f470cda9609b192"),
        ("gate", "b1fa24d268a54e845439f7b0da503075268a64ee"),
    )
    # Decimals of the token and of the fee currency (wei).
    token_decimals: int = 18
    fee_decimals: int = 18
    # Price series of the fee currency in the minute price feed.
    price_chain: str = "ethereum"
    price_symbol: str = "WETH"
    # Upper bounds (inclusive) of the holding tiers; above the last is the open tier.
    tier_bounds: tuple[int, ...] = (1500, 2250, 2800, 3500, 5000)
    # Exclusive token band of the leaderboard drill-down.
    band: tuple[int, int] = (750, 1500)
    # Recipient encoding: "trimmed" drops all leading zero bytes of the topic,
    # "fixed20" keeps the last 20 bytes.
    address_mode: str = "trimmed"
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "ChainConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ChainConfig()
