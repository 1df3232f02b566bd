"""Utilities for Hadoop-compatible file systems and the cluster's shared folder."""

import tempfile
import uuid
from contextlib import closing
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by `materialize` to its backing folder.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """An unused path inside the folder that all executors share."""
    return f"{_get_shared_root(spark).rstrip('/')}/reelmart/{label}-{uuid.uuid4().hex}"


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard for smaller files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a DataFrame to the shared folder and reading it back.

    The data survives executor loss. Unlike a checkpoint, it also gives Spark accurate size
    statistics, so a small intermediate result is broadcast and the large side of the join is not
    shuffled. The backing folder is removed by `delete_materialized` or when the application exits.
    """
    spark = df.sparkSession
    folder = new_shared_folder(spark, "step")
    df.write.mode("errorifexists").parquet(folder, compression=parquet_codec(spark))
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the folders backing materialized DataFrames, which must not be read afterwards."""
    for df in dfs:
        file_system, hadoop_path = _resolve_hadoop_path(
            df.sparkSession, _MATERIALIZED_FOLDERS.pop(df)
        )
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's last modification time in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the partition values in a folder written with `partitionBy(column)`."""
    name_parts = [name.partition("=") for name in list_folder(spark, folder)]
    return [value for name, _, value in name_parts if name == column]


def create_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def find_first_match(spark: SparkSession, pattern: str) -> str:
    """Return the first path that matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(pattern)
    return matches[0].getPath().toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def read_first_line(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    decoder = java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
    with closing(java_io.BufferedReader(decoder)) as reader:
        return reader.readLine()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, failing if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
