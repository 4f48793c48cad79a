"""Small helpers for folders on the cluster's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folder_has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and holds at least one data file (recursively)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    root = hpath.toUri().getPath().rstrip("/")
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        relative = files.next().getPath().toUri().getPath()[len(root):]
        # Spark skips names starting with "_" or "." at any depth (ledgers, markers).
        if not any(part.startswith(("_", ".")) for part in relative.split("/") if part):
            return True
    return False


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting it) on the cluster's file system."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """The small text files directly in ``folder``, by name."""
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    jvm = spark.sparkContext._jvm
    out = {}
    for status in fs.listStatus(hpath):
        if status.isFile():
            stream = fs.open(status.getPath())
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                lines = []
                line = reader.readLine()
                while line is not None:
                    lines.append(line)
                    line = reader.readLine()
            finally:
                stream.close()
            out[status.getPath().getName()] = "\n".join(lines)
    return out


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly in ``path`` whose names start with ``prefix``."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def make_folder(spark: SparkSession, path: str) -> bool:
    """Make an empty folder; False if there is one of this name."""
    hpath, fs = _fs(spark, path)
    return not fs.exists(hpath) and fs.mkdirs(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself, with all it holds."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)
