"""Session-level helpers: durable scratch space and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import BROADCAST_MAX_ROWS


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder.

    Without a checkpoint folder only a local-mode session (one machine, so any
    folder is shared) gets a new temporary folder; a cluster must name one.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        return tempfile.mkdtemp(prefix=f"tripmart-{label}-")
    return f"{base.rstrip('/')}/tripmart-{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, set up from ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach; only a local-mode
    session without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    d = checkpoint_dir(spark)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        d = tempfile.mkdtemp(prefix="tripmart-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def shared_folder(spark: SparkSession) -> str:
    """Where outputs that later sessions may find again are kept: the folder named by ``spark.checkpoint.dir``.

    Where none is named, the session's own checkpoint folder, so only this session finds them.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later jobs see exactly the same rows.

    Writes a reliable checkpoint into the shared checkpoint folder: iterative
    jobs keep a short plan, and a lost executor cannot change the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (runs a count)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking its size; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its commit marker is there)."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def committed_attempt(spark: SparkSession, step_dir: str) -> str | None:
    """The committed ``attempt=<id>`` folder under ``step_dir``, if a write finished.

    Steps write each try into a new attempt folder and never remove or replace
    one, so a try cut off mid-write leaves an uncommitted folder that is
    ignored, and the first committed try is the step's output.
    """
    fs, p = _fs(spark, step_dir)
    if not fs.exists(p):
        return None
    tries = sorted((st.getModificationTime(), st.getPath().toString())
                   for st in fs.listStatus(p) if st.getPath().getName().startswith("attempt="))
    for _, path in tries:
        if committed(spark, path):
            return path
    return None


def newest_attempt(spark: SparkSession, step_dir: str) -> str | None:
    """The latest committed ``attempt=<id>`` folder under ``step_dir``, for tables that are replaced."""
    fs, p = _fs(spark, step_dir)
    if not fs.exists(p):
        return None
    tries = sorted(((st.getModificationTime(), st.getPath().toString()) for st in fs.listStatus(p)
                    if st.getPath().getName().startswith("attempt=")), reverse=True)
    return next((path for _, path in tries if committed(spark, path)), None)


def input_files(spark: SparkSession, paths: list[str]) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of every file at or under ``paths``; changes when inputs do."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                st = files.next()
                found.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(found))


def new_attempt(step_dir: str) -> str:
    """A fresh attempt folder under ``step_dir`` for one try of a step."""
    return f"{step_dir.rstrip('/')}/attempt={uuid.uuid4().hex}"


def list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (none if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def read_parquet_folders(spark: SparkSession, paths: list[str], schema: str | None = None) -> DataFrame:
    """One DataFrame over several stored folders, each read on its own and unioned.

    Attempt and version folders look like partition folders to Spark, so they
    are not passed to one reader together.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    frames = [reader.parquet(p) for p in paths]
    if not frames:
        if schema is None:
            raise ValueError("no folders to read and no schema")
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
