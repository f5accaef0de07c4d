"""CSV exports and checkpoints that preserve values across a write/read round trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    input_file_name,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from friperie.operators.joins import join_lookup
from friperie.operators.reshape import quoted, union_by_name
from friperie.sources import files
from friperie.sources.loose_files import source_columns
from friperie.sources.scratch import materialize
from friperie.sources.stored import WRITE_ID_COLUMN, KeyedTable, CommittedWrite

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SOURCE_METADATA_SCHEMA = "source_file string, saved_at timestamp_ntz, serial bigint"


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write `rows` to a new folder as UTF-8 CSV with a header and no index; return the folder."""
    _write(rows, path, partition_by, "errorifexists")
    return path


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    with_source: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to the declared schema by name.

    Files saved from a DataFrame often start with unnamed index columns, one per load/save cycle,
    so headers can differ within a folder. Each file is parsed using its own header: undeclared
    columns are dropped and missing columns are null. Empty strings are read as null. A value that
    cannot be cast to its declared type fails the read instead of silently becoming null.

    Without a schema, all named columns are read as strings. Each file is read in order by a single
    task. `with_source` adds `source_columns` and a `serial` that increases within each file.
    """
    headers = materialize(_read_headers(spark, paths), "headers")
    distinct_headers = headers.select("names", "line_end").distinct()
    schema = schema or _merge_header_schemas(distinct_headers)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    match distinct_headers.take(2):
        case []:
            df = spark.createDataFrame(
                [],
                StructType(
                    [*target_schema, *StructType.fromDDL(_SOURCE_METADATA_SCHEMA)]
                ),
            )
        case [(column_names, line_sep)]:
            df = _read_with_same_header(
                spark, paths, column_names, line_sep, target_schema
            )
        case _:
            df = _read_with_mixed_headers(spark, paths, headers, target_schema)
    return df if with_source else df.select(*map(quoted, target_schema.names))


class CsvExports(KeyedTable):
    """Partitioned CSV exports in which the latest export of each key replaces earlier ones.

    `folders` lists the partition columns, which include the keys and are not stored in the files.
    Reads return all other columns as strings, plus `file_order`, a sort key for the export order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        folders: Sequence[str],
    ):
        super().__init__(spark, path, keys, partition_by=folders)

    def export(
        self, rows: DataFrame, order_by: Sequence[str], columns: Sequence[str]
    ) -> None:
        """Write `columns` sorted by `order_by`, as one file if small and several if large."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sort_cols = [*self.partition_by, *order_by]
        sorted_df = rows.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        self.append(sorted_df.select(*self.partition_by, *map(quoted, columns)))

    def _write(
        self, rows: DataFrame, folder: str, prior_writes: Sequence[CommittedWrite]
    ) -> None:
        data_fields = map(_string_field, rows.drop(*self.partition_by).columns)
        schema = StructType([*data_fields, *rows.select(*self.partition_by).schema])
        files.write_text(self.spark, f"{folder}/_schema.json", schema.json())
        _write(rows, folder, self.partition_by, "append")

    def _scan(self, writes: Sequence[CommittedWrite]) -> DataFrame:
        def load_write(write: CommittedWrite) -> DataFrame:
            reader = _build_csv_reader(self.spark, self._schema([write]), "\n")
            file_name = input_file_name()
            sort_key = struct(
                length(file_name), file_name, monotonically_increasing_id()
            )
            df = reader.csv(files.glob_escape(write.folder))
            return df.withColumns(
                {"file_order": sort_key, WRITE_ID_COLUMN: lit(write.number)}
            )

        return (
            union_by_name(*map(load_write, writes)) if writes else super()._scan(writes)
        )


def _write(rows: DataFrame, path: str, partition_by: Sequence[str], mode: str) -> None:
    writer = rows.write.mode(mode).options(
        **_CSV_OPTIONS,
        emptyValue="",
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.partitionBy(*partition_by).csv(path)


def _build_csv_reader(
    spark: SparkSession, schema: StructType, line_sep: str
) -> DataFrameReader:
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, lineSep=line_sep
    )
    return reader.options(mode="FAILFAST", maxColumns=len(schema) + 1)


def _string_field(name: str) -> StructField:
    return StructField(name, StringType())


def _source_metadata_columns() -> list[Column]:
    return [*source_columns(), monotonically_increasing_id().alias("serial")]


def _read_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parse the column `names` and `line_end` from the first line of each `source_file`."""
    lines = spark.read.text(paths, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    headers = lines.select("value", *_source_metadata_columns()).groupBy("source_file")
    headers = headers.agg(min_by("value", "serial").alias("line"))
    line = concat(lit(","), regexp_replace("line", "\\A\N{BYTE ORDER MARK}|\r\\z", ""))
    cells = regexp_extract_all(line, lit(',("(?:[^"]|"")*+"|[^,]*+)'), 1)
    column_names = transform(
        cells, lambda cell: regexp_replace(cell, r'\A"|"\z|(")"', "$1")
    )
    line_sep = when(col("line").endswith("\r"), "\r\n").otherwise("\n")
    return headers.select(
        "source_file", column_names.alias("names"), line_sep.alias("line_end")
    )


def _merge_header_schemas(headers: DataFrame) -> StructType:
    """Build an all-string schema of the named header columns, ordered by earliest position."""
    columns = headers.select(posexplode("names").alias("place", "name"))
    named_df = columns.filter(
        (col("name") != "") & ~col("name").startswith("Unnamed: ")
    )
    positions = (
        named_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    return StructType([_string_field(name) for _, name in sorted(positions.collect())])


def _read_with_same_header(
    spark: SparkSession,
    paths: str | list[str],
    column_names: list[str],
    line_sep: str,
    schema: StructType,
) -> DataFrame:
    """Read files with identical headers, allowing Spark's CSV reader to prune unused columns."""
    fields = [
        schema[name] if name in schema.names else _string_field(f"_unnamed_{index}")
        for index, name in enumerate(column_names)
    ]
    df = _build_csv_reader(spark, StructType(fields), line_sep).csv(paths)
    missing_fields = [field for field in schema if field.name not in df.columns]
    df = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return df.select(*map(quoted, schema.names), *_source_metadata_columns())


def _read_with_mixed_headers(
    spark: SparkSession, paths: str | list[str], headers: DataFrame, schema: StructType
) -> DataFrame:
    """Read files with different headers, resolving column positions separately for each file."""
    positions = transform(
        lit(schema.names), lambda name: array_position("names", name) - 1
    )
    # Lines are split on LF, which leaves a trailing CR in the last column of CRLF files.
    cr_index = when(col("line_end") != "\n", array_size("names") - 1)
    layouts = headers.select(
        "source_file", positions.alias("places"), cr_index.alias("unclean")
    )
    (max_columns,) = headers.agg(F.max(array_size("names"))).first()
    positional_schema = StructType(
        [_string_field(f"_{index}") for index in range(max_columns)]
    )
    df = _build_csv_reader(spark, positional_schema, "\n").csv(paths, mode="PERMISSIVE")
    df = df.select(
        array(*positional_schema.names).alias("cells"), *_source_metadata_columns()
    )

    def parse_field(index: int, field: StructField) -> Column:
        position = col("places")[index].cast("int")
        cleaned = nullif(regexp_replace(get("cells", position), r"\r\z", ""), lit(""))
        text = when(position == col("unclean"), cleaned).otherwise(
            get("cells", position)
        )
        if field.dataType == StringType():
            return text
        cast_error = raise_error(
            concat(lit(f"MALFORMED value of {field.name}: "), text)
        )
        return when(
            text.isNotNull(), coalesce(text.try_cast(field.dataType), cast_error)
        )

    data_cols = (
        parse_field(index, field).alias(field.name)
        for index, field in enumerate(schema)
    )
    metadata_cols = StructType.fromDDL(_SOURCE_METADATA_SCHEMA).names
    return join_lookup(df, layouts, ["source_file"]).select(*data_cols, *metadata_cols)
