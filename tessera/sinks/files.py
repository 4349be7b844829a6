"""Writers for job output.

Writers never delete: each run writes into a folder no earlier run used (see
:func:`tessera.session.new_run_dir`), so an output is replaced by publishing a
newer run folder, and a failed run leaves earlier output intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Writes ``df`` as Parquet to the new folder ``path``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_lines(df: DataFrame, path: str, single_file: bool = False,
                     order_by: list[Column | str] | None = None, file_name: str | None = None) -> str:
    """Writes ``df`` as JSON lines with null fields kept as ``null``.

    With ``single_file``, the rows are gathered into one partition only after
    all upstream work (scan, parse, aggregate) has run in parallel, optionally
    sorted, and written as one file, renamed to ``file_name`` when given.
    Returns the folder, or the file when it was renamed.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    if single_file and file_name:
        return _rename_single_part(df.sparkSession, path, file_name, ".json")
    return path


def write_text_lines(df: DataFrame, path: str, partition_by: list[str], line_sep: str = "\n") -> str:
    """Writes the single string column of ``df`` (besides ``partition_by``) as
    text lines, one folder per partition value."""
    df.write.mode("errorifexists").partitionBy(*partition_by).option("lineSep", line_sep).text(path)
    return path


def _rename_single_part(spark: SparkSession, folder: str, file_name: str, suffix: str) -> str:
    """Gives the one part file this run wrote in ``folder`` the name
    ``file_name``."""
    fs, hfolder = _fs(spark, folder)
    parts = [st.getPath() for st in fs.listStatus(hfolder)
             if st.getPath().getName().startswith("part-") and st.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hfolder, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not publish {target}")
    return target.toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (metadata only)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Creates the small file ``path`` (fails if it exists)."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
