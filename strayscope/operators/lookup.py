"""Summary tables and lookup joins.

Centroids, statistics and label mappings are nearly always tiny, but their size depends on the data.
These helpers check the size first: a small table is held in memory and broadcast, while a large one
stays distributed and uses a salted shuffle join to handle hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from strayscope.functions.expressions import aggregate, quote, quoted, with_columns
from strayscope.session import get_shuffle_partitions
from strayscope.settings import GROUP_ROWS, SMALL_TABLE_BYTES, SMALL_TABLE_ROWS
from strayscope.sources.workspace import cached, materialize

_STORED = "LogicalRelation"
_LOCAL = "LocalRelation"


def create_local_df(spark: SparkSession, columns: Mapping[str, Sequence]) -> DataFrame:
    """Create a DataFrame from model-sized arrays. Uses Arrow so that reading it does not start a Python worker."""
    return spark.createDataFrame(pa.table(dict(columns)))


def collect_if_small(df: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or the small-table byte limit.

    Stored tables and variable-width rows are sized on the cluster before anything is collected.
    """
    spark = df.sparkSession
    max_bytes = SMALL_TABLE_BYTES.of(spark)
    max_rows = min(
        max_rows or SMALL_TABLE_ROWS.of(spark), max_bytes // (8 * len(df.columns))
    )
    size_terms = [
        term
        for field in df.schema
        for term in _variable_size_terms(quote(field.name), field.dataType)
    ]
    if size_terms or _source_node_name(df) == _STORED:
        sizes_df = df.selectExpr(f"{' + '.join(['0', *size_terms])} AS size").limit(
            max_rows + 1
        )
        n_rows, n_bytes = sizes_df.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()
        if n_rows > max_rows or n_bytes > max_bytes:
            return None
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def to_local_df_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` as a local DataFrame, or None if it exceeds the small-table limits."""
    if df.isLocal():
        return (
            df
            if _analyzed_plan(df).maxRows().get()
            <= SMALL_TABLE_ROWS.of(df.sparkSession)
            else None
        )
    table = collect_if_small(df)
    return None if table is None else df.sparkSession.createDataFrame(table, df.schema)


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a summary table in memory if it is small, otherwise on shared storage.

    This ensures later reads see identical values, since a recomputed sum can differ in its last bit.
    """
    source_node = _source_node_name(df)
    with nullcontext() if source_node in (_STORED, _LOCAL) else cached(df):
        if (local_df := to_local_df_if_small(df)) is not None:
            return local_df
        return df if source_node == _STORED else materialize(df)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its summary table ``lookup``. ``how`` must be inner or one of the left join types."""
    if how in ("inner", "left") and (
        conflicting_columns := set(df.columns) & set(lookup.columns) - set(on)
    ):
        raise ValueError(
            f"the columns {sorted(conflicting_columns)} are reserved here; rename them in the input"
        )
    lookup = materialise(lookup)
    return (
        df.join(broadcast(lookup), list(on), how)
        if lookup.isLocal()
        else salted_join(df, lookup, list(on), how)
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    bounded: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``bounded`` to groups that fit in a single task and ``large`` to the rest, then union the results."""
    counts_df = aggregate(df, keys, {"n_points": "count(*)"})
    hot_keys = materialise(
        counts_df.where(f"n_points > {GROUP_ROWS.of(df.sparkSession)}")
    )
    if hot_keys.isEmpty():
        return bounded(df)
    small_df, large_df = (
        lookup_join(df, hot_keys, keys, how).select(*quoted(df.columns))
        for how in ("anti", "semi")
    )
    return bounded(small_df).unionByName(large(large_df))


def repartition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with a fixed partition count, so AQE cannot reduce parallelism for costly per-row work."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *quoted(keys))


def salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys and null keys to distribute them across tasks.

    Key frequencies come from the lookup table's ``n_points`` column, which is required for streaming
    input. If it is absent, they are counted from ``df``. The salt is based on the input partition id, so
    it can separate duplicate rows and is deterministic across task retries.
    """
    spark = df.sparkSession
    counts = (
        lookup
        if "n_points" in lookup.columns
        else aggregate(df, on, {"n_points": "count(*)"})
    )
    salts = counts.selectExpr(
        *quoted(on), f"ceil(n_points / {GROUP_ROWS.of(spark)}) _n_salts"
    ).where("_n_salts > 1")
    hot_keys = materialise(
        salts.orderBy(desc("_n_salts")).limit(SMALL_TABLE_ROWS.of(spark))
    )
    hot_keys = broadcast(hot_keys) if hot_keys.isLocal() else hot_keys

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            side_df.join(hot_keys, on, "left"), {"_salt": salt_expr}
        ).drop("_n_salts")

    has_null_key = " OR ".join(f"{name} IS NULL" for name in quoted(on))
    salted_df = add_salt(
        df,
        f"IF({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_n_salts, 1))",
    )
    replicated_df = add_salt(lookup, "explode(sequence(0L, coalesce(_n_salts, 1) - 1))")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _source_node_name(df: DataFrame) -> str:
    """Return the name of the source plan node, skipping deterministic projections and filters."""
    node = _analyzed_plan(df)
    while node.nodeName() in ("Project", "Filter") and node.deterministic():
        node = node.child()
    return node.nodeName()


def _variable_size_terms(expr: str, dtype: DataType) -> list[str]:
    """Return SQL terms for the byte sizes of the arrays, strings and binary values in ``expr``."""
    if isinstance(dtype, StructType):
        return [
            term
            for field in dtype
            for term in _variable_size_terms(
                f"{expr}.{quote(field.name)}", field.dataType
            )
        ]
    if isinstance(dtype, ArrayType):
        fixed_bytes = (
            8 * len(dtype.elementType)
            if isinstance(dtype.elementType, StructType)
            else 8
        )
        element_size = " + ".join(
            [str(fixed_bytes), *_variable_size_terms("element", dtype.elementType)]
        )
        return [
            f"coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size}), 0L)"
        ]
    return (
        [f"bigint(coalesce(octet_length({expr}), 0))"]
        if isinstance(dtype, StringType | BinaryType)
        else []
    )
