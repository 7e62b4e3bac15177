"""Compute a column using a per-task resource, such as a connection."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Resource = TypeVar("Resource")


def map_with_resource(
    values: Column,
    open_resource: Callable[[], AbstractContextManager[Resource]],
    process_batch: Callable[[Resource, pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Call ``process_batch`` on each Arrow batch of ``values``, with one resource per partition.

    Only ``open_resource`` is sent to the executors, so the resource need not be serializable.
    It is closed when the partition completes or fails.
    """

    def per_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open_resource() as resource:
            for batch in batches:
                yield process_batch(resource, batch)

    # Marked nondeterministic so that the optimizer never duplicates the call inside a filter.
    return F.arrow_udf(per_partition, result_type).asNondeterministic()(values)
