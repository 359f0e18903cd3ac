"""One job run over one input folder.

A ``Run`` materialises each shared intermediate table (silver filings, events,
abnormal returns, ...) once, as Parquet under the session's shared checkpoint
folder, and hands later stages the written table. That cuts lineage, so a lost
executor recomputes from the last written table rather than from raw input,
and it keeps a DAG that many features share from being recomputed per action.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewake.config import DEFAULTS, StudyConfig
from pricewake.sources.sinks import read_back, write_table
from pricewake.sources.tables import read_table

LAKE_CONF = "pricewake.lake.dir"


def lake_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    ``pricewake.lake.dir`` if set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``).
    """
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for written tables: set spark.checkpoint.dir "
            f"or {LAKE_CONF} on the session"
        )
    return root.rstrip("/")


class Run:
    """Memo of written tables for one (session, input folder)."""

    _lock = threading.RLock()
    _runs: dict[tuple[str, str], "Run"] = {}

    def __init__(self, spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULTS,
                 extra_rows: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = config
        # Rows appended to a raw table for this run only (e.g. labels fetched by the run).
        self.extra_rows = dict(extra_rows or {})
        self.root = f"{lake_root(spark)}/pricewake-run-{uuid.uuid4().hex[:12]}"
        self._tables: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}
        self._locks: dict[tuple[str, str], threading.RLock] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Run":
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
        with cls._lock:
            run = cls._runs.get(key)
            if run is None:
                run = cls._runs[key] = Run(spark, data_dir)
            return run

    @classmethod
    def install(cls, run: "Run") -> "Run":
        """Make ``run`` the memo for its (session, input folder), e.g. one with extra rows."""
        key = (run.spark.sparkContext.applicationId, os.path.abspath(run.data_dir))
        with cls._lock:
            cls._runs[key] = run
        return run

    @classmethod
    def reset(cls) -> None:
        """Forget all memoised runs (the next query recomputes from raw input)."""
        with cls._lock:
            cls._runs.clear()

    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        extra = self.extra_rows.get(name)
        return df if extra is None else df.unionByName(extra.select(*df.columns))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def kept(self, name: str) -> str:
        """A folder for what outlives the session: the same for every run over this input folder."""
        source = hashlib.sha256(os.path.abspath(self.data_dir).encode()).hexdigest()[:16]
        return f"{lake_root(self.spark)}/pricewake-kept/{source}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame],
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Build, write and read back ``name`` once per run; callers at the same time wait for the first."""
        with self._building("table", name):
            if name not in self._tables:
                df = build()
                path = self.path(name)
                write_table(df, path, partition_by=partition_by)
                self._tables[name] = read_back(self.spark, path, df)
            return self._tables[name]

    def memo(self, key: str, build: Callable[[], object]) -> object:
        """Build a value (a fitted model, a small parameter) once per run; callers at the same time wait for the first."""
        with self._building("memo", key):
            if key not in self._memo:
                self._memo[key] = build()
            return self._memo[key]

    def _building(self, kind: str, name: str) -> threading.RLock:
        """The lock held while ``name`` is built; others may be built meanwhile."""
        with self._lock:
            return self._locks.setdefault((kind, name), threading.RLock())
