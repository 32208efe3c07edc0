"""Parameters shared by the ledger operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# Quote currencies worth exactly one US dollar.
DEFAULT_STABLECOINS = ("USDT", "USDC")
# The quote whose markets give an intermediary currency its USD rate.
DEFAULT_RATE_ANCHOR = "USDT"
# A position worth less than this many dollars counts as flat.
DEFAULT_DUST_USD = 1.0
# Width of the time buckets that split one coin's history across tasks.
DEFAULT_BUCKET_MS = 7 * 24 * 3_600_000

# The time up to which jobs report unless they are given another: the end of the
# last closed quarter. It is fixed, so that newly landed data doesn't move reports.
DEFAULT_AS_OF = "2024-04-01 00:00:00"


@dataclass(frozen=True)
class LedgerConfig:
    """Knobs of the trade computation.

    ``bucket_ms`` does not change any result: it only sets how finely one
    account's history in one coin is split into independent tasks before the
    running totals are stitched together.
    """

    stablecoins: tuple[str, ...] = field(default=DEFAULT_STABLECOINS)
    rate_anchor: str = DEFAULT_RATE_ANCHOR
    dust_usd: float = DEFAULT_DUST_USD
    bucket_ms: int = DEFAULT_BUCKET_MS
