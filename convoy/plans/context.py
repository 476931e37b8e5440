"""One processing run over a folder of feeds, reusing each derived table it builds.

Gold marts share silver inputs (the registry, the assignment history, clean
telemetry, zones).  A run computes each of them once, checkpoints it to the
shared checkpoint folder, and hands the same frame to every mart that needs it,
as a nightly job would reuse the silver tables it has just written.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from convoy.config import DEFAULT_CONFIG, FleetConfig
from convoy.session import materialize, prepare
from convoy.sources.feeds import read_feed

_RUNS: dict[tuple, tuple[frozenset, "FleetRun"]] = {}


def folder_state(spark: SparkSession, folder: str) -> frozenset:
    """Path, size and modification time of every file under ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    found = set()
    while files.hasNext():
        f = files.next()
        found.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(found)


class FleetRun:
    """Feeds of one folder, a configuration, and the tables derived from them so far."""

    def __init__(self, spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG):
        self.spark = prepare(spark)
        self.folder = folder
        self.config = config
        self._built: dict[str, Any] = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str, config: FleetConfig = DEFAULT_CONFIG) -> "FleetRun":
        """The run over the folder's present files; a changed feed starts a new one."""
        key, files = (spark.sparkContext.applicationId, folder, config), folder_state(spark, folder)
        known, run = _RUNS.get(key, (None, None))
        if known != files:
            run = cls(spark, folder, config)
            _RUNS[key] = files, run
        return run

    @classmethod
    def over_tables(cls, spark: SparkSession, tables: dict[str, Any], config: FleetConfig = DEFAULT_CONFIG) -> "FleetRun":
        """A run whose marts are built from stored tables; ``tables`` holds them under the names that :meth:`once` uses."""
        run = cls(spark, "", config)
        run._built.update(tables)
        return run

    @staticmethod
    def forget_all() -> None:
        """Drop every remembered run, so the next query rebuilds from the feeds."""
        _RUNS.clear()

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    def once(self, name: str, build: Callable[[], Any], cut_lineage: bool = True) -> Any:
        """Build ``name`` on first use; DataFrames (or tuples of them) are checkpointed.

        With ``cut_lineage`` false the frame is only cached: for data one scan
        away from its source, recomputing a lost block is cheaper than writing
        a checkpoint.
        """
        if name not in self._built:
            value = build()
            keep = materialize if cut_lineage else _cache
            if isinstance(value, DataFrame):
                value = keep(value)
            elif isinstance(value, tuple):
                value = tuple(keep(v) if isinstance(v, DataFrame) else v for v in value)
            self._built[name] = value
        return self._built[name]


def _cache(df: DataFrame) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df
