"""Session helpers: where jobs keep durable intermediate data and outputs.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a real cluster). A local session without that setting gets a fresh temporary folder;
a cluster session without it is an error, because a machine-local folder would not survive the
loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_KEY = "revlens.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        folder = tempfile.mkdtemp(prefix="revlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their run folders (``revlens.output.dir`` if set)."""
    return spark.conf.get(_OUTPUT_KEY, None) or f"{shared_folder(spark).rstrip('/')}/revlens-output"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used; the job creates it with its first write."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the saved copy.

    Used where a plan with non-deterministic parts (sampling range bounds, generated ids) must
    be read more than once with identical rows, and where recomputation after a lost executor
    would otherwise rerun a long lineage.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    Like :func:`cut_lineage`, but later reads scan only the columns that they use.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
