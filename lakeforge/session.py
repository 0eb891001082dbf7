"""Session settings, table access and the shared work folder.

Every job in this package runs on a caller-supplied ``SparkSession``.
``build_session`` is a convenience for scripts and tests; on a cluster the
platform's own session is used unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC instants, ANSI arithmetic (bad casts go
# through ``try_*`` functions), and adaptive execution for runtime re-planning
# of joins, skewed partitions and shuffle partition counts.  Arrow batches are
# bounded by bytes, as texts may be long.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(master: str = "local[*]", app: str = "lakeforge", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (time zone first of all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landing table ``<root>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because the
    callers only ever add lazy projections and filters on top.
    """
    apply_defaults(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without the setting gets
    a private folder, so that small runs and tests work out of the box; a
    cluster session without it is an error, as executors could not share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="lakeforge-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/work/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table that is read several times to the shared folder, and read
    it from there."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path for ``path`` (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (schema, mark) through the Hadoop API."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, without reading the rest."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[tuple[str, int]]:
    """(path, bytes) of the data files directly or recursively under ``path``.

    Driver-side listing of file metadata only; bounded by the file count.
    """
    fs, jpath = hadoop_fs(spark, path)
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if suffix and not name.endswith(suffix):
            continue
        out.append((status.getPath().toString(), int(status.getLen())))
    return out
