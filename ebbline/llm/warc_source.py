"""The ``warc`` Spark data source, which filters on record headers before decoding payloads."""

import io
import operator
import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.llm.storage import resolve_filesystem, qualify_path
from ebbline.llm.warc_format import extract_payload, scan_records

SPLITS_FOLDER = "splits"
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_COMPARISON_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_BATCH_ROWS = 2**12
_BATCH_BYTES = 2**23
_BUFFER_BYTES = 2**18


@dataclass
class FileSplit(datasource.InputPartition):
    """The byte range ``start:end`` of a file, aligned to record boundaries."""

    path: str
    start: int
    end: int


class WarcSource(datasource.DataSource):
    """WARC data source. Options: ``path``, ``headers`` (comma-separated extras), ``payloads``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        header_fields = [f"`{name}` string" for name in self._header_columns()]
        payload_fields = ["payload binary"] * (
            self.options.get("payloads", "true").lower() == "true"
        )
        metadata_fields = ["content_length bigint", "headers map<string, string>"]
        return ", ".join(
            [
                "file string",
                "offset bigint",
                *header_fields,
                *metadata_fields,
                *payload_fields,
            ]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            qualify_path(self.options["path"]), self._header_columns(), schema
        )

    def _header_columns(self) -> dict[str, str]:
        extra_headers = filter(None, self.options.get("headers", "").lower().split(","))
        return {
            **{name.replace("-", "_"): name for name in extra_headers},
            **HEADER_COLUMNS,
        }


class WarcReader(datasource.DataSourceReader):
    """Plans one task per split and applies pushed-down header filters while scanning."""

    def __init__(
        self, path: str, header_columns: Mapping[str, str], schema: StructType
    ) -> None:
        self._path = path
        self._header_columns = header_columns
        self._schema = schema
        self._tests: list[tuple[str, Callable]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported_filters = []
        for condition in filters:
            column, predicate = _filter_to_predicate(condition)
            if predicate and (
                column in self._header_columns or column == "content_length"
            ):
                self._tests.append((column, predicate))
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> Sequence[FileSplit]:
        """Return the manifest's splits pruned by record type, or whole files if there is none."""
        filesystem, fs_path = resolve_filesystem(self._path)
        path_info, manifest_info = filesystem.get_file_info(
            [fs_path, f"{fs_path}/{SPLITS_FOLDER}"]
        )
        if path_info.is_file:
            return [FileSplit(self._path, 0, path_info.size)]
        if manifest_info.type != fs.FileType.Directory:
            return [
                FileSplit(
                    f"{self._path}/{posixpath.relpath(file.path, fs_path)}",
                    0,
                    file.size,
                )
                for file in filesystem.get_file_info(
                    fs.FileSelector(fs_path, recursive=True)
                )
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        if not filesystem.get_file_info(f"{manifest_info.path}/_SUCCESS").is_file:
            raise FileNotFoundError(
                f"the archives in {self._path} were not written completely"
            )
        predicates = [
            predicate for column, predicate in self._tests if column == "record_type"
        ]
        return [
            FileSplit(f"{self._path}/{split['file']}", split["start"], split["end"])
            for split in pq.read_table(
                manifest_info.path, filesystem=filesystem
            ).to_pylist()
            if any(
                all(predicate(record_type) for predicate in predicates)
                for record_type in split["record_types"]
            )
        ]

    def read(self, partition: FileSplit | None) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for row in self._rows(partition) if partition else ():
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: FileSplit) -> Iterator[dict]:
        filesystem, fs_path = resolve_filesystem(split.path)
        should_read_block = (
            self._passes if "payload" in self._schema.names else lambda _: False
        )
        with io.BufferedReader(
            filesystem.open_input_file(fs_path), _BUFFER_BYTES
        ) as file:
            file.seek(split.start)
            for offset, headers, block in scan_records(
                file, split.end, should_read_block
            ):
                if block is not None or self._passes(headers):
                    row = {"file": split.path, "offset": offset, "headers": headers}
                    if block is not None:
                        row["payload"] = extract_payload(headers, block)
                    yield row | self._columns(headers)

    def _columns(self, headers: dict[str, str]) -> dict[str, str | int | None]:
        header_values = {
            column: headers.get(name) for column, name in self._header_columns.items()
        }
        return {**header_values, "content_length": int(headers["content-length"])}

    def _passes(self, headers: dict[str, str]) -> bool:
        columns = self._columns(headers)
        return all(predicate(columns[column]) for column, predicate in self._tests)


def register_warc(spark: SparkSession) -> None:
    """Register ``spark.read.format("warc")`` and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    headers: Sequence[str] = (),
    payloads: bool = True,
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or from all such files in a folder.

    In addition to ``HEADER_COLUMNS``, each name in ``headers`` becomes a snake_case column; missing
    headers are null. Predicates in ``where`` on these columns and on ``content_length`` are pushed
    down and evaluated before payloads are decoded. With ``payloads=False``, none are decoded.
    A folder without archives produces an empty result.

    Spark 4.1 keeps one set of pushed filters per loaded source, so one query's filters would leak
    into the others. Filters added to the result are therefore not pushed, making it safe to reuse.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(
        headers=",".join(headers), payloads=payloads
    )
    # Pushdown barrier: Spark does not move filters past one it considers nondeterministic.
    return (
        reader.load(qualify_path(path)).where(where).where(F.spark_partition_id() >= 0)
    )


def _filter_to_predicate(condition: datasource.Filter) -> tuple[str, Callable | None]:
    """Return the filter's column and a SQL three-valued predicate (``None`` if unsupported)."""
    if isinstance(condition, datasource.Not):
        column, predicate = _filter_to_predicate(condition.child)
        return column, predicate and (
            lambda value: {True: False, False: True}.get(predicate(value))
        )
    column = ".".join(condition.attribute)
    match condition:
        case datasource.IsNull():
            return column, lambda value: value is None
        case datasource.IsNotNull():
            return column, lambda value: value is not None
        case datasource.EqualNullSafe(value=expected):
            return column, lambda value: value == expected
        case datasource.In(value=expected) if None not in expected:
            return column, lambda value: None if value is None else value in expected
    if compare := _COMPARISON_OPERATORS.get(type(condition)):
        return column, lambda value: (
            None if value is None else compare(value, condition.value)
        )
    return column, None
