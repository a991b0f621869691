"""Small file-system steps on the cluster's file system (through Hadoop's FileSystem API)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Compression of stored tables: review text takes about half of what it takes with Parquet's default.
CODEC = "zstd"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly in `path`; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def publish(spark: SparkSession, staging: str, target: str) -> str:
    """Move a fully written staging folder to `target`, which must not exist yet."""
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")
    return target


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under `paths` (names, sizes, modification times).

    Stored results derived from these inputs are kept under this digest, so a
    changed input gives a new digest and is never served an outdated result.
    """
    import hashlib

    digest = hashlib.sha256()
    for path in paths:
        fs, p = _fs_path(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:24]


def publish_or_reuse(spark: SparkSession, staging: str, target: str) -> str:
    """Move a complete staging folder to `target`, or keep the copy another run already published there."""
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        return target
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not move {staging} to {target}")
    return target
