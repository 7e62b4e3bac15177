"""Basic sinks: Parquet partitioned by route, text files and the console."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.ranking import ROW_INDEX_MASK

BYTE_ORDER_MARK = "\ufeff"


def write_routes(df: DataFrame, route_col: str, output_path: str) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``route_col``, in a single pass.

    Partitions are written to ``<output_path>/<route_col>=<value>``, and ``output_path`` must not
    exist yet. Returns the rows read back from all partitions.
    """
    df.write.partitionBy(route_col).parquet(output_path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_path).select(*df.columns)
    )


def to_text_lines(df: DataFrame, column: str) -> DataFrame:
    """Prepare a column's non-null strings for writing as one text file per partition.

    Readers strip a file's leading byte-order mark (BOM), so an extra one is prepended when a
    partition's first line starts with that character.
    """
    text = F.col(column)
    row_index = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    bom_prefix = F.when(
        (row_index == 0) & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    return df.filter(text.isNotNull()).select(
        F.concat_ws("", bom_prefix, text).alias("line_text")
    )


def write_lines(df: DataFrame, column: str, output_path: str) -> None:
    """Write a column's non-null strings as UTF-8 lines to ``output_path``, which must not exist."""
    to_text_lines(df, column).write.text(output_path)


def print_rows(df: DataFrame, max_rows: int) -> None:
    """Print the row count and first ``max_rows`` rows of a non-empty ``df``, for debugging."""
    if row_count := df.count():
        print(f"{row_count} rows")
        df.show(max_rows, truncate=False)
