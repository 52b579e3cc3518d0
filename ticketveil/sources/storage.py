"""Shared storage utilities: the checkpoint directory, atomic output commits and append-only batch tables.

Each output is written to a hidden staging folder next to its destination, then committed atomically. On file systems
with atomic folder renames, the commit is a rename. An object store would copy the files one by one, so there the folder
stays in place and a small manifest in ``_commits`` maps the output's name to it. Readers resolve both kinds of output
through :func:`published`.

This module never deletes or overwrites data.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

# A merge-on-read table is compacted into a snapshot after this many batches.
SNAPSHOT_EVERY = 64

# File systems with atomic renames. Set COMMIT_SETTING to "rename" or "manifest" to override the commit method.
RENAMING_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")
COMMIT_SETTING = "spark.ticketveil.commit"

_MANIFESTS = "_commits"
_HIDDEN_PREFIXES = {"rename": "_draft-", "manifest": "_data-"}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``checkpoint()`` at ``spark.checkpoint.dir``, and give this application's folder there.

    Only a local session may go without the setting, since its tasks all see the same disk. It then
    uses the session's own working folder under ``spark.local.dir``, which Spark removes when it stops.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or f"file://{SparkFiles.getRootDirectory()}/checkpoints"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path on shared storage, for results with no caller-specified destination."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for rows whose size is a poor estimate of their processing cost.

    This is the number of cores or, on a cluster, ``spark.sql.shuffle.partitions`` if that is larger.
    """
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if it would otherwise use at most half of them.

    Text processing costs far more per byte than Spark's size-based splitting assumes. Larger scans keep
    their input partitioning, so that duplicates of a key can be reduced before any shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if df.rdd.getNumPartitions() <= num_cores // 2
        else df
    )


def hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    filesystem, path = hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def list_folder_entries(
    spark: SparkSession, folder: str, prefix: str = ""
) -> list[str]:
    """List a folder's entries and committed outputs that start with ``prefix``, sorted and with the prefix removed.

    Returns an empty list if the folder does not exist.
    """
    names = set(_list_names(spark, folder))
    if _MANIFESTS in names:
        names = names.union(_list_names(spark, f"{folder}/{_MANIFESTS}")) - {_MANIFESTS}
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def read_json_record(spark: SparkSession, location: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    filesystem, path = hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def write_record(spark: SparkSession, location: str, record: dict) -> None:
    """Write a small JSON file atomically, using a rename or, on an object store, a direct upload.

    Raises:
        FileExistsError: If the file already exists.
    """
    filesystem, path = hadoop_path(spark, location)
    write_path = path
    if filesystem.getUri().getScheme() in RENAMING_SCHEMES:
        write_path = hadoop_path(
            spark, f"{path.getParent()}/{_HIDDEN_PREFIXES['rename']}{uuid.uuid4().hex}"
        )[1]
    if filesystem.exists(path):
        raise FileExistsError(f"{location} exists and is not overwritten")
    stream = filesystem.create(write_path, False)
    stream.write(json.dumps(record).encode())
    stream.close()
    if write_path is not path and not filesystem.rename(write_path, path):
        raise FileExistsError(f"another job has written {location} in the meantime")


def _summarize_folder(spark: SparkSession, folder: str) -> dict:
    filesystem, path = hadoop_path(spark, folder)
    summary = filesystem.getContentSummary(path)
    return {
        "folder": path.getName(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
    }


def published(spark: SparkSession, location: str) -> str:
    """Resolve an output, or a path inside one, to its physical path: ``location`` itself unless a manifest maps it.

    Raises:
        OSError: If the file count or total size no longer matches the manifest.
    """
    filesystem, path = hadoop_path(spark, location)
    if path.isRoot() or filesystem.exists(path):
        return location
    parent = published(spark, path.getParent().toString())
    name = path.getName()
    manifest = read_json_record(spark, f"{parent}/{_MANIFESTS}/{name}")
    if manifest and manifest != _summarize_folder(
        spark, f"{parent}/{manifest['folder']}"
    ):
        raise OSError(f"the files of {location} have changed since they were committed")
    return posixpath.join(parent, manifest["folder"] if manifest else name)


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a hidden staging folder to write to, and commit it as ``destination`` if the write succeeds.

    Readers never see partial output, and a job that fails midway can safely be rerun.

    Raises:
        FileExistsError: If ``destination`` already exists.
    """
    filesystem, target = hadoop_path(spark, destination)
    method = spark.conf.get(
        COMMIT_SETTING,
        "rename" if filesystem.getUri().getScheme() in RENAMING_SCHEMES else "manifest",
    )
    if method not in _HIDDEN_PREFIXES:
        raise ValueError(
            f"{COMMIT_SETTING} must be one of {', '.join(_HIDDEN_PREFIXES)}"
        )
    parent, name = posixpath.split(destination.rstrip("/"))
    manifest_path = posixpath.join(parent, _MANIFESTS, name)

    def destination_exists() -> bool:
        return filesystem.exists(target) or filesystem.exists(
            hadoop_path(spark, manifest_path)[1]
        )

    if destination_exists():
        raise FileExistsError(f"{destination} exists and is not overwritten")
    staging_path = posixpath.join(parent, _HIDDEN_PREFIXES[method] + uuid.uuid4().hex)
    yield staging_path
    if destination_exists():
        raise FileExistsError(f"another job has written {destination} in the meantime")
    if method == "manifest":
        write_record(spark, manifest_path, _summarize_folder(spark, staging_path))
    elif not filesystem.rename(hadoop_path(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {destination}")


def list_uncommitted_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the uncommitted staging folders in ``folder``. They belong to jobs that failed or are still running."""
    prefixes = tuple(_HIDDEN_PREFIXES.values())
    manifest_dir = f"{folder}/{_MANIFESTS}"
    outputs = [
        name
        for name in _list_names(spark, manifest_dir)
        if not name.startswith(prefixes)
    ]
    committed = {
        read_json_record(spark, f"{manifest_dir}/{name}")["folder"] for name in outputs
    }
    return sorted(
        name
        for name in _list_names(spark, folder)
        if name.startswith(prefixes) and name not in committed
    )


def _current_part_paths(spark: SparkSession, table: str) -> list[str]:
    snapshot = max(map(int, list_folder_entries(spark, table, "snapshot=")), default=-1)
    newer_batches = [
        f"batch={number}"
        for number in list_folder_entries(spark, table, "batch=")
        if int(number) > snapshot
    ]
    parts = newer_batches if snapshot < 0 else [f"snapshot={snapshot}", *newer_batches]
    return [published(spark, f"{table}/{part}") for part in parts]


def committed_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a table's latest snapshot and all later batches. The result may contain duplicate keys."""
    return spark.read.schema(schema).parquet(*_current_part_paths(spark, table))


def commit_batch(
    rows: DataFrame,
    table: str,
    number: int | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append ``rows`` to a Parquet table as partition ``batch=<number>``, unless that batch is already committed.

    The cost of an append depends on the batch size, not the table size. For merge-on-read tables, pass
    ``merge`` to periodically compact the table into a snapshot, so that readers need not scan every batch.
    Batch numbers must increase; the default is the next available one. Concurrent writers are not supported.
    """
    spark = rows.sparkSession
    committed_batches = list(map(int, list_folder_entries(spark, table, "batch=")))
    if number is None:
        number = max(committed_batches, default=-1) + 1
    if number in committed_batches:
        return
    with publishing(spark, f"{table}/batch={number}") as staging_path:
        rows.write.parquet(staging_path)
    if merge and len(part_paths := _current_part_paths(spark, table)) > SNAPSHOT_EVERY:
        with publishing(spark, f"{table}/snapshot={number}") as staging_path:
            merge(spark.read.schema(rows.schema).parquet(*part_paths)).write.parquet(
                staging_path
            )
