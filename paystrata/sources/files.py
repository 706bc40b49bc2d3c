"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import re
import tempfile
from itertools import islice
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique directory under the cluster's shared checkpoint directory.

    Lazily evaluated results may read it at any time, so it is deleted only on application exit.
    """
    scratch_dir = f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, path = _get_filesystem_and_path(spark, source)
    if not fs.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a file written by ``write_text``, or return an empty string if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def read_first_lines(spark: SparkSession, location: str, count: int) -> list[str]:
    """Return up to the first ``count`` non-blank lines of a text file without reading the rest."""
    fs, path = _get_filesystem_and_path(spark, location)
    java_io = spark._jvm.java.io
    stream = fs.open(path)
    try:
        if not location.endswith(".csv"):
            codec_factory = getattr(
                spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
            )
            codec = codec_factory(fs.getConf()).getCodec(path)
            stream = codec.createInputStream(stream) if codec else stream
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        lines = (line.removeprefix("\ufeff") for line in iter(reader.readLine, None))
        return list(islice((line for line in lines if line.strip(" \t")), count))
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paystrata-"))
    return sc.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
