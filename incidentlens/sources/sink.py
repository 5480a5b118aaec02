"""Writers: a study result as one CSV file, and folder moves for atomic results."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Writer options that make the file read back unchanged: quote fields holding
# the delimiter, quotes or line breaks, double embedded quotes, keep spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    # A value that no text holds: an empty string is then not taken for NULL.
    "nullValue": "\u0001",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(result: DataFrame, path: str, single_file: bool = True,
             overwrite: bool = False) -> None:
    """Write ``result`` as comma-separated text with a header into folder ``path``.

    With ``single_file`` the rows go to one file in result order (the last
    stage runs as one task, which suits study results: they are aggregates
    whose size is bounded by their key count).  Without it, each partition
    writes its own part file in parallel.

    Writing into an existing folder fails unless ``overwrite`` is set.  Even
    then nothing is deleted: the new result is written to a staging folder,
    the old folder is moved aside to ``<path>.previous-<id>`` and the new one
    moved into place, so readers never see a half-written result.
    """
    out = result.coalesce(1) if single_file else result
    if not overwrite:
        out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        return
    spark = result.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    try:
        out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(staging)
    except BaseException:
        remove_own_folder(spark, staging)
        raise
    publish(spark, staging, path, replace=True)


def publish(spark: SparkSession, staging: str, final: str, replace: bool = False) -> None:
    """Move a finished staging folder to ``final``.

    An existing ``final`` is an error unless ``replace``; then it is moved
    aside to ``<final>.previous-<id>`` (kept, never deleted).
    """
    if path_exists(spark, final):
        if not replace:
            raise FileExistsError(final)
        move_folder(spark, final, f"{final}.previous-{uuid.uuid4().hex[:12]}")
    move_folder(spark, staging, final)


def csv_read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder written by ``csv_sink``: text columns, or ``schema`` if given."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` of a location, for any Hadoop-compatible store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def first_lines(spark: SparkSession, files: list[str], encoding: str) -> dict[str, str]:
    """The first line of each text file, compressed or not; the rest is not read."""
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark.sparkContext._jsc.hadoopConfiguration())

    def first_line(file: str) -> str:
        fs, hpath = hadoop_path(spark, file)
        stream, codec = fs.open(hpath), codecs.getCodec(hpath)
        try:
            text = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(text, encoding)).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(first_line, files)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-compatible file system)."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; fails if ``dst`` exists."""
    fs, hsrc = hadoop_path(spark, src)
    _, hdst = hadoop_path(spark, dst)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created itself in the same run."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
