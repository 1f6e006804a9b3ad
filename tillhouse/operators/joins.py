"""Joins that handle skewed keys on the left side.

None of them forces a broadcast: Spark broadcasts a side only if its size is below the session's
threshold. Otherwise skew is handled in two ways. Adaptive query execution (AQE) splits partitions
that are large in bytes. It misses duplicate rows, which compress to almost nothing, so where the
left side may have duplicates, `skew.find_hot_keys` counts them and the join salts those keys.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType

from tillhouse.errors import InvalidInputError
from tillhouse.operators.columns import (
    column,
    rename,
    require_distinct_names,
    make_unique_name,
)
from tillhouse.operators.rows import drop_null_keys, fill_missing
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.session import shuffle_partitions

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 1024


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Collection = (),
    salt_by: str | None = None,
) -> DataFrame:
    """Join with null-safe equality, returning the left columns and then the right non-key columns.

    `hot` lists values of the first join key to salt, for inner joins and any kind of left join;
    see `salt_hot_keys`.

    This form also lets AQE split skewed partitions. AQE only splits a join that reads directly
    from two shuffles, and a plain join to an aggregate on the same key reads from the aggregate
    instead. Null-safe keys force a separate shuffle.
    """
    for key in keys:
        left, right = _align_key_types(left, right, key)
    if hot:
        salt_col = make_unique_name("salt", [*left.columns, *right.columns])
        left, right = salt_hot_keys(left, right, keys[0], hot, salt_col, salt_by)
        return null_safe_join(left, right, [*keys, salt_col], how).drop(salt_col)
    right_keys = {
        key: make_unique_name(f"right_{key}", [*left.columns, *right.columns])
        for key in keys
    }
    conditions = [
        column(key).eqNullSafe(column(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(rename(right, right_keys), conditions, how).drop(
        *right_keys.values()
    )


def key_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    hot: Collection = (),
    salt_by: str | None = None,
) -> DataFrame:
    """Join like `null_safe_join`, except that null keys never match."""
    return null_safe_join(left, drop_null_keys(right, [key]), [key], how, hot, salt_by)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join the lookup table `right` onto `left`.

    Null keys match each other, duplicate keys on the right fan out the left row, and overlapping
    column names get the `suffixes`. If the right table is too large for Spark to broadcast, hot
    keys are salted.
    """
    shared_cols = set(left.columns) & set(right.columns) - {key}
    left = rename(left, {name: name + suffixes[0] for name in shared_cols})
    right = rename(right, {name: name + suffixes[1] for name in shared_cols})
    hot = (
        () if left.isStreaming or _is_broadcastable(right) else find_hot_keys(left, key)
    )
    joined = null_safe_join(left, right, [key], hot=hot)
    require_distinct_names(joined.columns)
    return joined


def attach_aggregate(
    parents: DataFrame,
    aggregate: DataFrame,
    key: str,
    defaults: Mapping[str, object],
    hot: Collection | None = None,
) -> DataFrame:
    """Left join per-key measures onto the parent rows, filling missing values from `defaults`.

    Measures whose key has no parent are dropped. A parent column with the same name as a measure
    is kept as `source_<name>`.

    `hot` lists the parents' hot keys, or is None if they are unknown. If it is empty, a plain join
    reads directly from the aggregate, avoiding a second shuffle.
    """
    parents = _rename_conflicting_columns(
        parents, [name for name in aggregate.columns if name != key]
    )
    if hot is None or hot:
        return fill_missing(key_join(parents, aggregate, key, hot=hot or ()), defaults)
    parents, aggregate = _align_key_types(
        parents, drop_null_keys(aggregate, [key]), key
    )
    right_key = make_unique_name(f"right_{key}", [*parents.columns, *aggregate.columns])
    joined = parents.join(
        rename(aggregate, {key: right_key}), column(key) == column(right_key), "left"
    )
    return fill_missing(joined.drop(right_key), defaults)


def attach_scalar(df: DataFrame, aggregate: Column, output_col: str) -> DataFrame:
    """Add a global aggregate to every row.

    Uses a scalar subquery, since an unpartitioned window would run in a single task.
    """
    return _rename_conflicting_columns(df, [output_col]).withColumn(
        output_col, df.agg(aggregate).scalar()
    )


def in_range_of(other: DataFrame, name: str) -> Column:
    """Build a predicate that checks the column is within its min/max range in `other`.

    Nulls pass if the column has nulls in `other`. Apply this filter before joining a large table to
    `other`. The bounds become literals, so predicate pushdown skips Parquet row groups outside them.
    """
    value = column(name)
    min_value, max_value, has_null = other.agg(
        F.min(value).cast("string"),
        F.max(value).cast("string"),
        bool_or(value.isNull()),
    ).first()
    data_type = other.schema[name].dataType
    in_range = value.between(
        lit(min_value).cast(data_type), lit(max_value).cast(data_type)
    )
    return in_range | value.isNull() if has_null else in_range


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: Collection,
    salt_col: str,
    salt_by: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row of a hot key a salt, and replicate its right rows for every salt value.

    `salt_col` is derived from the left column `salt_by`, which should differ even between duplicate
    rows, or otherwise from the row's partition id. It is never random, so a task retried after an
    executor failure sends every row to the same partition.
    """
    num_salts = min(
        _SALTS_PER_PARTITION * shuffle_partitions(left.sparkSession), _MAX_SALTS
    )
    is_hot = null_safe_isin(key, hot)
    salt_source = F.hash(column(salt_by)) if salt_by else spark_partition_id()
    left_salt = when(is_hot, pmod(salt_source, lit(num_salts))).otherwise(0)
    right_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return left.withColumn(salt_col, left_salt), right.withColumn(
        salt_col, explode(right_salts)
    )


def _rename_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    reserved = {name.lower() for name in names}
    conflicts = [name for name in df.columns if name.lower() in reserved]
    return rename(
        df, {name: make_unique_name(f"source_{name}", df.columns) for name in conflicts}
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the broadcast threshold. Triggers no job."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _align_key_types(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Reject a join between string and non-string keys, unless one key column is all null.

    Spark would cast implicitly, either matching "007" with 7 or failing. An all-null key column,
    whose type cannot be inferred reliably, is cast to the other side's type.
    """
    left_type = left.schema[key].dataType
    right_type = right.schema[key].dataType
    if isinstance(left_type, StringType) == isinstance(right_type, StringType):
        return left, right
    if _is_all_null(right, key):
        return left, right.withColumn(key, lit(None).cast(left_type))
    if _is_all_null(left, key):
        return left.withColumn(key, lit(None).cast(right_type)), right
    raise InvalidInputError(
        f"Cannot join on {key}: it is {left_type.simpleString()} on one side"
        f" and {right_type.simpleString()} on the other"
    )


def _is_all_null(df: DataFrame, key: str) -> bool:
    return not df.isStreaming and df.filter(column(key).isNotNull()).isEmpty()
