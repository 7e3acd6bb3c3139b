"""Usage tariffs as parameters, and the pricing expressions built from them.

Two gigabyte definitions are in use: the streaming daily-usage path prices data per 2^30
bytes, the hourly billing job per 10^9 bytes. Both charge 1 ZAR per minute of call time and
49 ZAR per gigabyte, with no rounding and no minimum charge.

Money is always priced once from integer totals (bytes, seconds), never by summing per-event
doubles, so results do not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tariff:
    zar_per_minute: float = 1.0
    zar_per_gb: float = 49.0
    bytes_per_gb: float = float(2**30)

    def voice_cost(self, seconds: Column) -> Column:
        """Cost of a number of call seconds: seconds / 60 * ZAR per minute."""
        return seconds.cast("double") / F.lit(60.0) * F.lit(float(self.zar_per_minute))

    def data_cost(self, total_bytes: Column) -> Column:
        """Cost of a number of bytes: bytes * ZAR per GB / bytes per GB."""
        return total_bytes.cast("double") * F.lit(float(self.zar_per_gb)) / F.lit(float(self.bytes_per_gb))


# Message aggregator tariff: 1 ZAR per minute, 49 ZAR per 2^30 bytes.
BINARY_TARIFF = Tariff(zar_per_minute=1.0, zar_per_gb=49.0, bytes_per_gb=float(2**30))

# Billing tariff: 1 ZAR per minute, 49 ZAR per 10^9 bytes.
DECIMAL_TARIFF = Tariff(zar_per_minute=1.0, zar_per_gb=49.0, bytes_per_gb=1e9)
