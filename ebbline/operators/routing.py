"""Union, route and repartition batch and streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.session import get_shuffle_partitions

ERROR_ROUTE = "error"


def validate_matching_types(inputs: Sequence[DataFrame]) -> None:
    """Raise ``TypeError`` unless all inputs have the same column names and types."""
    expected_types = dict(inputs[0].dtypes)
    for df in inputs[1:]:
        if dict(df.dtypes) != expected_types:
            raise TypeError(f"cannot unite {expected_types} with {dict(df.dtypes)}")


def union_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union the inputs by name, keeping duplicates. Mismatched types are rejected, not coerced."""
    validate_matching_types(inputs)
    return reduce(DataFrame.unionByName, inputs)


def connect(sides: Mapping[str, tuple[DataFrame, Sequence[Column | str]]]) -> DataFrame:
    """Project inputs with different schemas to a common one and union them, tagged by ``side``."""
    return union_inputs(
        [
            df.select(F.lit(side).alias("side"), *projection)
            for side, (df, projection) in sides.items()
        ]
    )


def select_routes(
    df: DataFrame, route: Column, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add each row's ``route`` and emit the row once per ``selection`` that includes that route."""
    matches = [
        F.when(F.col("route").isin(*routes), name)
        for name, routes in selections.items()
    ]
    return (
        df.withColumn("route", route)
        .withColumn("selection", F.explode(F.array(*matches)))
        .filter(F.col("selection").isNotNull())
    )


def dispatch(
    df: DataFrame,
    kind: Column,
    value: Column,
    handlers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Add a ``message`` column by applying the handler for each row's ``kind`` to ``value``.

    ``route`` is set to that kind, or to ``error`` if no handler matches or it returns null.
    """
    if ERROR_ROUTE in handlers:
        raise ValueError(f"the route {ERROR_ROUTE!r} is reserved for unhandled rows")
    messages = [
        F.when(kind == name, handler(value)) for name, handler in handlers.items()
    ]
    handled_df = df.withColumn(
        "message", F.coalesce(*messages, F.lit(None).cast("string"))
    )
    route = F.when(F.col("message").isNotNull(), kind).otherwise(ERROR_ROUTE)
    return handled_df.withColumn("route", route)


def partition_by_rule(df: DataFrame, partition_expr: Column, n_tasks: int) -> DataFrame:
    """Send each row to the partition given by ``partition_expr``; add its ID as ``task_no``."""
    repartitioned_df = df.repartitionById(n_tasks, partition_expr.cast("int"))
    return repartitioned_df.withColumn("task_no", F.spark_partition_id())


def rebalance(df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition round-robin into ``n_tasks`` partitions; add the partition ID as ``task_no``."""
    return df.repartition(n_tasks).withColumn("task_no", F.spark_partition_id())


def replicate(df: DataFrame, n_copies: int) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbering the copies from 0 in ``copy_no``."""
    if n_copies < 1:
        raise ValueError("at least one copy is needed")
    return df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
    )


def broadcast_to_tasks(df: DataFrame, n_tasks: int) -> DataFrame:
    """Replicate every row to each of ``n_tasks`` parallel consumers, identified by ``task_no``.

    Each consumer receives the whole input, so it gets an equal share of the shuffle partitions
    rather than a single one.
    """
    partitions_per_task = max(
        1, get_shuffle_partitions(df.sparkSession) // max(1, n_tasks)
    )
    partition_id = F.col("copy_no") * partitions_per_task + F.pmod(
        F.hash(*df.columns), partitions_per_task
    )
    replicated_df = replicate(df, n_tasks).repartitionById(
        n_tasks * partitions_per_task, partition_id
    )
    return replicated_df.withColumnRenamed("copy_no", "task_no")
