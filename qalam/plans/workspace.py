"""A run's intermediate tables and models, built once and then read back.

The jobs form a pipeline: merge, clean, stylometry, TF-IDF, split, train.
Each stage writes its result under the run folder and later stages read that
written table, which cuts lineage (a lost executor recomputes from the last
written table, not from the raw input) and lets one run serve many reports.
A stage is built at most once per run.

By default each process is a run of its own. With ``spark.qalam.run`` set to a
name, all processes that give that name and data folder share one run: what one has trained or streamed
is found by the next. A stage is recorded once it is finished, and an
unfinished one is built anew in another folder, so no file of an earlier process is overwritten.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from qalam.session import new_run_dir, shared_dir

RUN_NAME = "spark.qalam.run"


class Workspace:
    """Folder of one run over one data folder, with memoised stages."""

    _registry: dict[tuple[str, str, str | None], Workspace] = {}
    _registry_lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str, root: str, lasting: bool = False):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.root = root
        self.lasting = lasting
        self._built: dict[str, str] = {}
        self._values: dict[str, object] = {}
        self._lock = threading.RLock()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Workspace:
        """The workspace of this Spark application for ``data_dir``."""
        name = spark.conf.get(RUN_NAME, None)
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name)
        with cls._registry_lock:
            ws = cls._registry.get(key)
            if ws is None:
                if name:
                    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
                    ws = cls(spark, data_dir, f"{shared_dir(spark)}/qalam-run-{name}/{source}", lasting=True)
                else:
                    ws = cls(spark, data_dir, new_run_dir(spark, "pipeline"))
                cls._registry[key] = ws
            return ws

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, name: str, build: Callable[[str], None]) -> str:
        """Path of stage ``name``, running ``build(path)`` the first time."""
        with self._lock:
            if name not in self._built:
                self._built[name] = self._finished(name) or self._build(name, build)
            return self._built[name]

    def _finished(self, name: str) -> str | None:
        """Where an earlier process of a lasting run has left the stage."""
        if not self.lasting:
            return None
        try:
            return self.spark.read.text(self.path(f"finished/{name}")).first()[0]
        except AnalysisException:
            return None

    def _build(self, name: str, build: Callable[[str], None]) -> str:
        path = self.path(name)
        if self.lasting:
            path = f"{path}-{uuid.uuid4().hex[:8]}"
        build(path)
        if self.lasting:
            self.spark.createDataFrame([(path,)], "path string").coalesce(1).write.text(self.path(f"finished/{name}"))
        return path

    def value(self, name: str, compute: Callable[[], object]) -> object:
        """A small driver-side value (a stop list, label names), computed once."""
        with self._lock:
            if name not in self._values:
                self._values[name] = compute()
            return self._values[name]
