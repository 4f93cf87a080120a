"""Exact-name file writers and folder readers for report and result files.

Spark's writers choose part-file names; review folders and downstream tools
need ``bundle_<n>.txt`` or ``result_<n>.csv``.  :func:`write_named_files`
writes one file per row from the executors through ``pyarrow.fs`` (local
paths, HDFS or object stores), to a temporary name first and then renamed, so
a retried task leaves one complete file, and returns a manifest.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file_name string, n_bytes long, error string"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's own writers resolve it: without a scheme it lies on the
    cluster's default file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def filesystem(path: str):
    """``(pyarrow filesystem, path inside it)`` for a qualified path."""
    import pyarrow.fs as pafs

    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "file:///" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        path = "s3:" + rest
    return pafs.FileSystem.from_uri(path)


def write_named_files(df: DataFrame, name_col: str, content_col: str, out_dir: str) -> DataFrame:
    """Write each row's content (text as UTF-8, or bytes) to ``out_dir/<name>``.

    Returns ``file_name, n_bytes, error`` per row; a failed write is an error
    row, not a failed job.
    """
    target = qualified(df.sparkSession, out_dir.rstrip("/"))

    def write(batches):
        fs, root = filesystem(target)
        fs.create_dir(root, recursive=True)
        for pdf in batches:
            names, sizes, errors = [], [], []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content or b"")
                path = f"{root}/{os.path.basename(str(name))}"
                tmp = f"{path}.tmp-{uuid.uuid4().hex}"
                try:
                    with fs.open_output_stream(tmp) as fh:
                        fh.write(data)
                    fs.move(tmp, path)
                    names.append(name)
                    sizes.append(len(data))
                    errors.append(None)
                except OSError as exc:
                    names.append(name)
                    sizes.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"file_name": names, "n_bytes": sizes, "error": errors})

    return df.select(name_col, content_col).mapInPandas(write, MANIFEST_SCHEMA)


def read_text_folder(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Each matching file in ``folder`` as one document: ``path, file_name, text``."""
    df = spark.read.option("wholetext", True).option("pathGlobFilter", glob).text(folder)
    name = F.col("_metadata.file_name")
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.url_decode(name).alias("file_name"),
        F.col("value").alias("text"),
    )


def read_binary_folder(spark: SparkSession, folder: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """Raw files below ``folder``: ``path, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select("path", "content")
    )
