"""Conversion between files in the drop folder and a DataFrame with one row per file.

Parsers consume the DataFrame (`file_path`, `modified_at`, `content`), so the same code handles both
live and archived folders.
"""

from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from indexwarden.operators.frames import union_all
from indexwarden.storage import files

# By default, a file stream ignores files over a week older than the latest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Still unsafe in a path after URL encoding: '+' for spaces, '*', and a name's leading '.' or '_'.
_PATH_ESCAPES = {
    r"\+": "%20",
    r"\*": "%2A",
    r"(?<![^/])\.": "%2E",
    r"(?<![^/])_": "%5F",
}


def read_drop_folder(
    spark: SparkSession, folder: str, file_glob: str = "*"
) -> DataFrame:
    """Recursively read files whose names match `file_glob`, with paths relative to `folder`.

    Other files are not opened. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    scan_df = _scan_binary_files(spark.read, folder, file_glob)
    non_empty_files_df = _to_drop_files(scan_df, folder)

    # The scan skips zero-byte files, so recover them from its input file listing.
    path = _relative_path(spark, _unescape_path(F.col("uri")), folder)
    all_paths_df = files.list_input_files(scan_df).select(path.alias("file_path"))
    empty_files_df = all_paths_df.join(
        non_empty_files_df, "file_path", "left_anti"
    ).withColumn("content", F.lit(""))
    return union_all([non_empty_files_df, empty_files_df])


def watch_drop_folder(
    spark: SparkSession, folder: str, file_glob: str = "*"
) -> DataFrame:
    """Stream files like `read_drop_folder`, processing each once and skipping empty files."""
    reader = spark.readStream.options(**MAX_FILE_AGE_OPTIONS)
    return _to_drop_files(_scan_binary_files(reader, folder, file_glob), folder)


def restore_drop_folder(drop_files_df: DataFrame, folder: str) -> None:
    """Restore archived files to a shared folder, writing them from the executors.

    Each file is written to a temporary path and then renamed, and existing files are skipped, so
    task retries are idempotent.
    """
    spark = drop_files_df.sparkSession
    files.make_folder(spark, folder)
    root_uri = files.qualify_path(spark, folder)

    def write_files(rows) -> None:
        file_system, root = FileSystem.from_uri(root_uri)
        for relative_path, content in rows:
            path = f"{root.rstrip('/')}/{relative_path}"
            if file_system.get_file_info(path).is_file:
                continue
            parent = path.rpartition("/")[0]
            temp_path = f"{parent}/_draft-{uuid4().hex}"
            file_system.create_dir(parent)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.encode("utf-8"))
            file_system.move(temp_path, path)

    drop_files_df.select(_escape_path(F.col("file_path")), "content").foreachPartition(
        write_files
    )


def _scan_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str, file_glob: str
) -> DataFrame:
    filtered_reader = reader.options(recursiveFileLookup=True, pathGlobFilter=file_glob)
    return filtered_reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)


def _to_drop_files(scan_df: DataFrame, folder: str) -> DataFrame:
    return scan_df.select(
        _relative_path(scan_df.sparkSession, F.col("path"), folder).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _relative_path(spark: SparkSession, path: Column, folder: str) -> Column:
    depth = len([part for part in files.qualify_path(spark, folder).split("/") if part])
    return _unescape_path(F.regexp_replace(path, rf"\A([^/]+/+){{{depth}}}", ""))


def _escape_path(path: Column) -> Column:
    """Percent-encode characters that would hide a file from Spark or allow path traversal."""
    encoded = F.replace(F.url_encode(path), F.lit("%2F"), F.lit("/"))
    for pattern, replacement in _PATH_ESCAPES.items():
        encoded = F.regexp_replace(encoded, pattern, replacement)
    return encoded


def _unescape_path(path: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
