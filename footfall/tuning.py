"""Performance tuning settings. They control how work is distributed and never affect results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that is configured like any other Spark SQL setting."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Approximate number of rows per key that one task processes before the key is split across tasks.
ROWS_PER_SLICE = IntSetting("spark.footfall.rowsPerSlice", 50_000)

# Route and host tables with up to this many rules are inlined as expressions, avoiding a join.
MAX_INLINE_RULES = IntSetting("spark.footfall.maxInlineRules", 40)

# Route and host tables up to this size are broadcast. Larger ones are shuffled.
MAX_BROADCAST_RULE_BYTES = IntSetting("spark.footfall.maxBroadcastRuleBytes", 16 << 20)

# Above this many accounts per address, passwords are matched to account names by signature
# instead of by a scan.
MAX_OWNERS_TO_SCAN = IntSetting("spark.footfall.maxOwnersToScan", 200)
