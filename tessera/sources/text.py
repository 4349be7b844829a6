"""Text-line inputs: plain text files, or a table of (file_name, line) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import is_blank, with_json_object


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``."""
    return spark.read.text(path)


def lines_in_folder(text_files: DataFrame, folder: str) -> DataFrame:
    """Lines of the files whose name lies under ``folder`` (e.g. ``'ints/'``).

    The prefix test is pushed into the Parquet scan as a string-prefix filter.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    return text_files.where(F.col("file_name").startswith(prefix)).select("value")


def scan_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parses the JSON-lines files under ``path`` against ``schema``.

    Blank lines are dropped. ``_corrupt`` holds the text of lines that are
    not JSON objects (the fields are then null); it is null for good lines.
    """
    lines = spark.read.text(path).where(~is_blank("value"))
    return with_json_object(lines, F.col("value"), schema, "_r").select(
        "_r.*", F.when(F.col("_r").isNull(), F.col("value")).alias("_corrupt"))


def scan_binary_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Every file under ``path`` (recursively) as ``file_name, size, content``.

    Spark's binary file source reads each file into one row, so a file must
    stay under 2 GB. File sources skip zero-length files (they have no
    splits), so empty files are added from the file listing, which holds
    names and sizes only.
    """
    import fnmatch

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    data = reader.load(path).select(F.col("path").alias("file_name"), F.col("length").alias("size"), "content")
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = []
    listing = fs.listFiles(root, True)
    while listing.hasNext():
        st = listing.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and not name.startswith((".", "_")) and (not pattern or fnmatch.fnmatch(name, pattern)):
            empty.append((st.getPath().toString(), 0, bytearray()))
    if not empty:
        return data
    return data.unionByName(spark.createDataFrame(empty, "file_name string, size bigint, content binary"))
