"""Session-derived settings: the shared folder for checkpoints and job outputs.

On a cluster the folder comes from ``spark.checkpoint.dir``, which must be a path every executor
and the driver can reach (HDFS, S3, a shared mount). Only when Spark runs in local mode and no
folder is configured does this module pick a private temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a fresh temporary folder only for local-mode sessions without the setting,
    and registers it as the SparkContext checkpoint folder so that ``DataFrame.checkpoint``
    works. On a cluster without the setting it raises, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    with _LOCK:
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
                )
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="fieldwork-")
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "checkpoints"))
        return _LOCAL_ROOTS[app]


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of a named job under the shared folder, so that a rerun replaces it.

    With ``source``, the folder of its input, each input has an output folder of its own.
    """
    own = f"/{hashlib.sha1(source.encode()).hexdigest()[:12]}" if source else ""
    return f"{shared_dir(spark)}/fieldwork-jobs/{job}{own}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder.

    Used where a plan would otherwise recompute a long chain of stages, as in pyramid levels.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BATCH_BYTES = 8 << 20
BATCH_ROWS = 32


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, after its session is told to read Parquet and hand rows to Python a few MB at a time.

    Rows with whole arrays of cells are large: the 4096 that a Parquet reader decodes at once by default
    would take more than a GB in each task. Reading narrow rows in small batches costs no measurable time.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    df.sparkSession.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(BATCH_ROWS))
    return df


@contextmanager
def few_rows_to_python(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Hand column functions ``rows`` at a time inside the block, since Spark bounds their batches by rows alone."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one as Parquet, and read it back.

    Later stages start from the files, whose size Spark knows when it plans joins.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
