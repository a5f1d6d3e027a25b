"""Spark session settings for running the jobs, and tables kept in the shared folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: AQE re-plans joins and splits skewed
# partitions at run time; timestamps render in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "celltrace") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: `spark.checkpoint.dir`.

    A local session without one gets a scratch folder; on a cluster a missing
    setting is an error, since no machine-local folder can take its place.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="celltrace-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_made: ContextVar[list[SavedTables] | None] = ContextVar("made", default=None)


class SavedTables:
    """Intermediate tables of one job, written once to the shared folder and read from there.

    A saved table survives the loss of executors and cuts the plan. The job drops a
    table as soon as nothing reads it any more; tables that a returned, still
    unread result depends on go with `drop_all`, or when Python ends.
    """

    _open: list[SavedTables] = []

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/tables-{uuid.uuid4().hex}"
        self.names: set[str] = set()
        SavedTables._open.append(self)
        if (made := _made.get()) is not None:
            made.append(self)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        if name in self.names:
            raise ValueError(f"table {name} is already written")
        self.names.add(name)
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            self.names.remove(name)
            self._delete(self.path(name))

    def drop_all(self) -> None:
        if self in SavedTables._open:
            SavedTables._open.remove(self)
            self.names.clear()
            self._delete(self.folder)

    def _delete(self, path: str) -> None:
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)


@contextmanager
def note_saved_tables() -> Iterator[list[SavedTables]]:
    """A list of the `SavedTables` that are made within, for a job that drops them once its own result is written."""
    made: list[SavedTables] = []
    before = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(before)


@atexit.register
def drop_saved_tables() -> None:
    """Delete every table that jobs of this Python process have saved and not dropped yet."""
    for tables in list(SavedTables._open):
        try:
            tables.drop_all()
        except Exception as error:  # the session's JVM may have ended first
            print(f"left behind: {tables.folder} ({type(error).__name__})")
