"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import quoted

BROADCAST_LIMIT_SETTING = "spark.hemalake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
N_SALT_BUCKETS = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose size determines the join strategy.

    A table within the broadcast limit is broadcast, which avoids shuffling the other side. A larger table
    uses a salted join to spread skewed keys across tasks.
    """

    table: DataFrame
    broadcastable: bool

    @classmethod
    def measured(cls, df: DataFrame) -> Lookup:
        """Create a lookup, estimating its size from the rows because compressed file sizes are unreliable."""
        limit_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        row_bytes_sql = f"octet_length(to_json(struct(*))) + {8 * len(df.columns)}"
        return cls(
            df,
            df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
            <= limit_bytes,
        )

    @property
    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if small, else a sort-merge hint, for joins that need no salting."""
        return (
            F.broadcast(self.table) if self.broadcastable else self.table.hint("merge")
        )

    def reduced(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a projection or aggregation. The row count cannot grow, so the size is not re-estimated."""
        return replace(self, table=transform(self.table))

    def join(
        self,
        df: DataFrame,
        on: Sequence[str] | Mapping[str, str],
        how: str = "left",
        match_nulls: bool = True,
    ) -> DataFrame:
        """Join the lookup table's non-key columns onto ``df``.

        ``on`` lists the shared join keys, or maps key names in ``df`` to those in the lookup table.
        """
        join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
        aliases = {
            right_key: f"_key_{position}"
            for position, right_key in enumerate(join_keys.values())
        }
        equality_op = "<=>" if match_nulls else "="
        conditions = [
            f"{quoted(left_key)} {equality_op} {aliases[right_key]}"
            for left_key, right_key in join_keys.items()
        ]
        lookup_df = self.table.withColumnsRenamed(aliases)
        if self.broadcastable:
            lookup_df = F.broadcast(lookup_df)
        else:
            # Hashing the row keeps the salt deterministic across task retries. Exact duplicates share a salt,
            # and adaptive query execution splits the resulting skewed sort-merge partition.
            df = df.withColumn("_salt", F.expr(f"pmod(hash(*), {N_SALT_BUCKETS})"))
            lookup_df = lookup_df.withColumn(
                "_key_salt", F.expr(f"explode(sequence(0, {N_SALT_BUCKETS - 1}))")
            ).hint("merge")
            conditions.append("_salt = _key_salt")
        joined_df = df.join(lookup_df, F.expr(" AND ".join(conditions)), how)
        return joined_df.drop("_salt", "_key_salt", *aliases.values())


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], is_hot: Column
) -> DataFrame:
    """Inner join two large, materialized DataFrames, handling hot keys separately.

    ``is_hot`` marks the few keys in ``lookup_df`` that match many rows of ``df``. They are joined through a
    `Lookup`, and only the remaining, unskewed keys go through a regular sort-merge join.
    """
    hot_lookup = Lookup.measured(lookup_df.filter(is_hot))
    unskewed_df = df.join(hot_lookup.hinted, list(on), "anti").join(
        lookup_df.filter(~is_hot).hint("merge"), list(on)
    )
    return unskewed_df.unionByName(hot_lookup.join(df, on, "inner", match_nulls=False))
