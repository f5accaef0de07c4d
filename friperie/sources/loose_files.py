"""Readers for folders of many small files, producing one row per file."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, replace, unix_seconds, url_decode
from pyspark.sql.streaming import DataStreamReader

from friperie.functions.times import from_epoch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def source_columns() -> list[Column]:
    """Return columns for the input file path (`source_file`) and modification time (`saved_at`)."""
    # Spark reports the path as a URI, where '+' is literal and must not be decoded as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    saved_at = from_epoch(unix_seconds("_metadata.file_modification_time"))
    return [path.alias("source_file"), saved_at.alias("saved_at")]


def read_files(spark: SparkSession, folder: str, glob_filter: str = "*") -> DataFrame:
    """Recursively read each non-empty file as a row with `source_columns` and its full `text`.

    Files are opened only if `text` is used.
    """
    return _load_whole_text_files(spark.read, folder, glob_filter)


def stream_files(spark: SparkSession, folder: str, glob_filter: str = "*") -> DataFrame:
    """Stream files with the same columns as `read_files`. Files must be created atomically."""
    return _load_whole_text_files(
        spark.readStream.schema(_BINARY_FILE_SCHEMA), folder, glob_filter
    )


def _load_whole_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str, glob_filter: str
) -> DataFrame:
    df = reader.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_filter
    )
    return df.select(*source_columns(), col("content").cast("string").alias("text"))
