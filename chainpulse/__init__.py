"""chainpulse: token distribution, badge holdings and wallet growth analytics on Spark."""

from .config import DEFAULT_CONFIG, ChainConfig

__all__ = ["DEFAULT_CONFIG", "ChainConfig"]
