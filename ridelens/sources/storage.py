"""Where jobs write, and how a table's versions are laid out.

A written table lives under ``<root>/<name>/`` with one folder per run,
``version=<utc time>-<random>``.  Spark writes ``_SUCCESS`` into a folder
only when its job commits, so readers take the newest committed version and
a half-written run is never read.  Nothing is deleted: older versions stay
for readers that still use them and for housekeeping outside this library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.ridelens.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder tables are written under: ``spark.ridelens.output.dir``, else the warehouse.

    On a cluster all machines have to share it.  A path without a scheme, or
    with ``file:``, may well be a shared mount, so it is taken as it is, with a warning.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        local = _fs(spark, root)[0].getUri().getScheme() == "file"
        if local and not spark.sparkContext.master.startswith("local"):
            warnings.warn(f"tables are written to {root}, which all machines have to share; {OUTPUT_DIR_KEY} names another folder", stacklevel=2)
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly in ``path`` ending with ``suffix``, sorted by name."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    if fs.getFileStatus(hpath).isFile():
        return [path]
    names = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(n for n in names if n.endswith(suffix) and not n.rsplit("/", 1)[-1].startswith(("_", ".")))


def file_digests(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """One digest per file at any depth below ``path`` (or of the file itself), in order of arrival.

    Each stands for that file and all before it: their names, sizes and times.
    """
    fs, hpath = _fs(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        hidden = any(part.startswith(("_", ".")) for part in name[len(hpath.toString()) :].split("/"))
        if name.endswith(suffix) and not hidden:
            found.append((status.getModificationTime(), name, status.getLen()))
    digest, digests = hashlib.sha256(), []
    for file in sorted(found):
        digest.update(repr(file).encode())
        digests.append(digest.hexdigest()[:32])
    return digests


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a commit marker) at once with all its text; an existing one is left as it is."""
    folder, _, name = path.rpartition("/")
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        if read_marker(spark, path) is None:
            raise OSError(f"{path} is empty, so it commits nothing; remove it to go on")
        return
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(draft, hpath):
        raise OSError(f"{path} could not be written")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker; None if it doesn't exist or is empty."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text or None


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; returns the version folder."""
    path = f"{table_root.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    for name in reversed(list_dirs(spark, table_root)):
        if name.startswith("version=") and path_exists(spark, f"{table_root}/{name}/_SUCCESS"):
            return f"{table_root}/{name}"
    return None


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """Read the newest committed version of a table."""
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
