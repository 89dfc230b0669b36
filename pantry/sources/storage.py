"""Working folders for jobs that write tables.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir`` so that every executor, and a restarted driver, sees
the same files.  Only a local session with no such setting gets a private
folder of its own; on a cluster the setting is required.
"""

import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions only."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="pantry-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by setting the reliable folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/pantry-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the rows once
    (a reliable RDD checkpoint runs its job a second time to save it), and
    the files survive the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def publish(spark: SparkSession, text: str, path: str) -> bool:
    """Make a small text file appear at ``path``, whole and at once; False if there is one already."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, fs = _file_system(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    # Unlike FileSystem.rename, this one never replaces a file.
    kinds = getattr(jvm.org.apache.hadoop.fs.Options, "Rename")
    options = spark.sparkContext._gateway.new_array(kinds, 1)
    options[0] = kinds.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
            fs.makeQualified(draft), fs.makeQualified(target), options
        )
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def last_version(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """The highest number whose file exists, 0 if there is none; numbers start at 1 and have no gaps."""
    low, high = 0, 1
    while path_exists(spark, path_of(high)):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if path_exists(spark, path_of(middle)) else (low, middle)
    return low


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """How many data files Spark has written to a folder, and their bytes."""
    pattern, fs = _file_system(spark, f"{folder}/part-*")
    found = fs.globStatus(pattern) or []
    return len(found), sum(f.getLen() for f in found)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """The folders directly in ``folder``, or ``folder`` itself if it also holds files or no folder."""
    path, fs = _file_system(spark, folder)
    found = list(fs.listStatus(path))
    return [f.getPath().toString() for f in found] if found and all(f.isDirectory() for f in found) else [folder]


def plain_path(spark: SparkSession, path: str) -> str:
    """A path without scheme, host and trailing slash, as it stands in the full names of the files below it."""
    found, fs = _file_system(spark, path)
    return fs.makeQualified(found).toUri().getPath().rstrip("/")
