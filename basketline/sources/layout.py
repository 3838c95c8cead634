"""Physical table layout for data skipping, so small batches and queries avoid full table scans.

A table's files are sorted by ``bucket``, a hash of the series name or ID, and then by date. A
filter on either lets Parquet skip the row groups and pages of all other buckets and dates.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketline.functions.text import pack_digest, unpack_digest

NUM_BUCKETS = 1024


def hash_bucket(column: Column | str) -> Column:
    return F.pmod(F.hash(column), F.lit(NUM_BUCKETS))


def is_in_values(column: str, values: Iterable[int], sql_function: str = "") -> Column:
    """Build an ``IN`` predicate on ``column``, applying ``sql_function`` to each value if given."""
    in_list = ", ".join(f"{sql_function}({value})" for value in values)
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def in_buckets(buckets: Iterable[int]) -> Column:
    """Build a predicate matching rows in ``buckets`` or in files without a ``bucket`` column."""
    return is_in_values("bucket", buckets) | F.isnull("bucket")


def in_epoch_days(epoch_days: Iterable[int]) -> Column:
    """Build a predicate matching ``date`` against ``epoch_days`` (days since 1970-01-01)."""
    return is_in_values("date", epoch_days, "date_from_unix_date")


def collect_epoch_days() -> Column:
    """Aggregate dates into a set for ``in_epoch_days``. Its size is bounded by the date range."""
    return F.collect_set(F.unix_date("date"))


@dataclass(frozen=True)
class Table:
    """A table's physical layout. Upserts match on ``key`` and never change the sort columns."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    digests: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition a full table so that each file covers a narrow range of the sort key.

        A table without ``cluster_by`` is only rebalanced.
        """
        if not self.cluster_by:
            return df.hint("rebalance")
        return (
            self._with_bucket(df)
            .withColumns({name: pack_digest(name) for name in self.digests})
            .repartitionByRange(*self._order())
            .withColumns({name: unpack_digest(name) for name in self.digests})
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the storage schema and sort it within partitions."""
        output_df = self._with_bucket(df)
        sort_cols = self._order()
        return output_df.sortWithinPartitions(*sort_cols) if sort_cols else output_df

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        return (
            df.withColumn("bucket", hash_bucket(self.bucket_by))
            if self.bucket_by
            else df
        )

    def _order(self) -> list[str]:
        return [
            *self.partition_by,
            *(["bucket"] if self.bucket_by else []),
            *self.cluster_by,
        ]
