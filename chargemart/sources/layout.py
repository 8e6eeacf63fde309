"""Physical table layouts that enable data skipping, which Parquet uses in place of indexes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import TimestampNTZType

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet can skip individual pages, and Z-ordering needs many pages to be selective on every key.
_CLUSTERED_PAGE_ROWS = 256
_QUANTILES = 32
_Z_ORDER = "z_order"
_READ_ORDER = "read_order"


@dataclass(frozen=True)
class Layout:
    """A table's data-skipping settings, from coarse to fine.

    ``partition_by`` creates a folder per value and is intended for integer period columns.
    ``cluster_by`` Z-orders by integer keys, so that each file and page covers a narrow range of
    every key.
    ``sort_by`` orders rows that tie on the preceding keys; end it with a unique column so that the
    rows of a hot key are spread over many tasks and files.
    ``bloom_filters`` speed up equality filters on columns that are not leading sort keys.
    ``rows_per_file``, if nonzero, limits how much data is rewritten to update one row.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    rows_per_file: int = 0

    def __post_init__(self) -> None:
        for name in ("partition_by", "sort_by", "bloom_filters", "cluster_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def write(self, df: DataFrame, folder: str, presorted: bool = False) -> None:
        """Write a DataFrame to a folder that must not exist yet.

        ``presorted`` rows come directly from files with this layout and are written in their
        existing order, without a shuffle.
        """
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.bloom_filters
        }
        if self.cluster_by:
            options["parquet.page.row.count.limit"] = _CLUSTERED_PAGE_ROWS
        else:
            options |= get_encoding_options(df)
        if self.rows_per_file:
            options["maxRecordsPerFile"] = self.rows_per_file
        ordered_df = self._keep_order(df) if presorted else self._arrange(df)
        writer = ordered_df.write.options(**options)
        writer.option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.partitionBy(*self.partition_by).parquet(folder)

    def partitions_of(self, df: DataFrame) -> list[Row]:
        """Collect the distinct partition values, bounded by the number of calendar periods."""
        return df.select(*self.partition_by).distinct().collect()

    def folder_of(self, partition: Row) -> str:
        """Return the relative folder that Spark writes a partition to."""
        return "/".join(
            f"{name}={_NULL_PARTITION if partition[name] is None else partition[name]}"
            for name in self.partition_by
        )

    def _keep_order(self, df: DataFrame) -> DataFrame:
        """Preserve the read order, which the writer's own sort by partition columns would lose."""
        indexed_df = df.withColumn(_READ_ORDER, monotonically_increasing_id())
        return indexed_df.sortWithinPartitions(*self.partition_by, _READ_ORDER).drop(
            _READ_ORDER
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        cluster_keys = self.cluster_by
        if len(cluster_keys) > 1:
            df = _with_z_order(df, cluster_keys)
            cluster_keys = [_Z_ORDER]
        if cluster_keys or self.sort_by:
            sort_keys = [*self.partition_by, *cluster_keys, *self.sort_by]
            return (
                df.repartitionByRange(*sort_keys)
                .sortWithinPartitions(*sort_keys)
                .drop(_Z_ORDER)
            )
        if self.partition_by:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            return df.hint("rebalance", *self.partition_by)
        return df


def get_encoding_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that enable delta encoding and Zstandard for data with timestamps.

    Such data grows with traffic. Tables of ids and keys keep the defaults because they would
    compress so well that Spark would broadcast even very large ones.
    """
    has_timestamps = any(
        isinstance(field.dataType, TimestampNTZType) for field in df.schema
    )
    return (
        {"compression": "zstd", "parquet.writer.version": "v2"}
        if has_timestamps
        else {}
    )


def _with_z_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a column that interleaves the bits of each key's approximate rank."""
    bits_per_key = min(63 // len(keys), 20)
    fractions = ", ".join(str(step / _QUANTILES) for step in range(_QUANTILES + 1))
    quantile_exprs = (
        f"percentile_approx({key}, array({fractions}), 500)" for key in keys
    )
    ranked_df, terms = df, []
    for key_index, (key, quantiles) in enumerate(
        zip(keys, df.selectExpr(*quantile_exprs).first())
    ):
        ranked_df = _with_rank(ranked_df, key, quantiles or [0] * (_QUANTILES + 1))
        # Parsing the binary digits in a higher base spaces the bits out for interleaving.
        spread_bits = f"conv(bin(bigint({key}_rank * {2**bits_per_key - 1})), {2 ** len(keys)}, 10)"
        terms.append(f"shiftleft(bigint({spread_bits}), {key_index})")
    return ranked_df.select(*df.columns, expr(" + ".join(terms)).alias(_Z_ORDER))


def _with_rank(df: DataFrame, key: str, quantiles: Sequence[int]) -> DataFrame:
    """Add ``<key>_rank``, from 0 to 1, using binary search over the quantiles and interpolation.

    Ranking keeps hot keys and outliers from compressing the other values into a narrow range.
    ``Bucketizer`` does the search because inlining it for several keys generates a method too
    large for the JVM to compile.
    """
    last_index_by_split = {
        float(value): i for i, value in enumerate(quantiles[:-1]) if i
    }
    rank_col = f"{key}_rank"
    indices = [0, *last_index_by_split.values()]
    bucketizer = Bucketizer(
        splits=[-inf, *last_index_by_split, inf], inputCol=key, outputCol=rank_col
    )

    def lookup_by_bucket(values: Iterable[float]) -> str:
        return "get(array({}), {})".format(
            ", ".join(f"{value}D" for value in values), rank_col
        )

    lower_bound = lookup_by_bucket(quantiles[i] for i in indices)
    slope = lookup_by_bucket(1 / (quantiles[i + 1] - quantiles[i] + 1) for i in indices)
    bucket_offset = f"least(greatest(({key} - {lower_bound}) * {slope}, 0D), 1D)"
    rank_expr = f"coalesce({lookup_by_bucket(indices)} + {bucket_offset}, 0D) * {1 / _QUANTILES}D"
    return bucketizer.transform(df).withColumn(rank_col, expr(rank_expr))


DEFAULT_LAYOUT = Layout()
BY_MONTH = Layout(partition_by=("year", "month"))
