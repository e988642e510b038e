"""Where jobs keep intermediate tables, and how they cut lineage.

Long replication jobs must survive lost executors, so intermediate results are
written as tables into the shared folder named by ``spark.checkpoint.dir`` and
read back, instead of being cached on executors.  The folder is read from the
session; only a local session without one gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: The folders that ``materialize`` has made, by the table read from them.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def storage_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    On a cluster the folder must be configured; a local session without one
    gets a new scratch folder so that tests and single-machine runs work.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tablesync-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path under the storage folder that no other run uses."""
    return f"{storage_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the storage folder and read it back.

    This cuts the lineage: a lost executor later re-reads the written files
    rather than recomputing every upstream shuffle.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, to free their space before a job ends.

    Nothing may read them afterwards, so whatever is derived from them has to be written first.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
