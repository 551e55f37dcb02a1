"""Shared storage for checkpoints and intermediate data that must survive executor loss."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from thumbcast import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may leave the setting out. It then works in its warehouse.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                CHECKPOINT_DIR_KEY, None
            ) or _get_local_checkpoint_folder(spark)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so its rows, row order and partitioning stay stable."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def release_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Unpersist an RDD that an iterative job no longer needs and delete its checkpoint files."""
    rdd.unpersist()
    if checkpoint_dir := rdd.getCheckpointFile():
        fs, hadoop_path = files.locate(spark, checkpoint_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner size statistics.
    """
    path = generate_temp_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already shipped or submitted as an archive."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{generate_temp_path(spark, package_dir.name)}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_package.add(spark.sparkContext)


def _get_local_checkpoint_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
