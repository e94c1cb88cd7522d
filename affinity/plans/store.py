"""A folder of stage tables with an append-only commit log.

Each stage is written to a fresh ``attempt-<uuid>`` folder and becomes visible only
when a commit record naming that folder is appended to ``_commits``. A run that stops
part-way leaves at most an uncommitted folder that nobody reads; the rerun writes a new
attempt and commits it, so partial output is replaced without deleting anything.
All I/O goes through Spark, so the root can be any Hadoop URI shared by the cluster.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from affinity.storage import shared_folder

_COMMIT_SCHEMA = "stage string, path string, ts double, meta string"


def code_digest() -> str:
    """A digest of this package's source, so stored results of older code are not reused."""
    import pathlib
    h = hashlib.sha256()
    base = pathlib.Path(__file__).resolve().parents[1]
    for f in sorted(base.rglob("*.py")):
        h.update(f.relative_to(base).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def run_root(spark: SparkSession, kind: str, *parts) -> str:
    """A stable folder under the checkpoint root for one job over one input: the same
    input files, parameters and code always map to the same folder, so a rerun resumes."""
    digest = hashlib.sha256(repr((code_digest(),) + parts).encode("utf-8")).hexdigest()[:20]
    return f"{shared_folder(spark)}/{kind}-{digest}"


def table_root(spark: SparkSession, kind: str, data_dir: str) -> str:
    """The folder of a table that is kept current from the log in ``data_dir``. It depends on nothing else, so new
    files and new code go on with the same table."""
    return f"{shared_folder(spark)}/{kind}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:20]}"


def _size_and_time(spark: SparkSession, file: str) -> tuple[int, int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(file))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def input_identity(df: DataFrame) -> tuple:
    """An identity of what a DataFrame computes, for naming stored runs: the files it
    reads, with size and time of change, so a replaced file is read afresh, and its physical plan with expression ids removed, so a filtered or projected
    log never shares stored stages with another. The plan text is the same in every
    process for the same files and transformations, so a restarted job finds its
    stages. In-memory data has no files; its semantic hash stands in for them."""
    import contextlib
    import io
    import re
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = re.sub(r"#\d+L?|plan_id=\d+", "", buf.getvalue())
    files = tuple((f, *_size_and_time(df.sparkSession, f)) for f in sorted(df.inputFiles()))
    return files + (plan,) if files else (plan, df.semanticHash())


class StageStore:
    """Committed stage tables and scalars under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: dict[str, dict] | None = None

    def _commits(self) -> dict[str, dict]:
        if self._log is None:
            try:
                rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
            except AnalysisException:
                rows = []
            latest: dict[str, dict] = {}
            for r in sorted(rows, key=lambda r: r["ts"]):
                latest[r["stage"]] = {"path": r["path"], "meta": json.loads(r["meta"] or "{}")}
            self._log = latest
        return self._log

    def done(self, stage: str) -> bool:
        return stage in self._commits()

    def meta(self, stage: str) -> dict:
        return self._commits()[stage]["meta"]

    def read(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self._commits()[stage]["path"])

    def commit(self, stage: str, path: str | None = None, meta: dict | None = None) -> None:
        row = [(stage, path, time.time(), json.dumps(meta or {}, sort_keys=True))]
        (self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_commits"))
        self._commits()[stage] = {"path": path, "meta": meta or {}}

    def write(self, stage: str, df: DataFrame, meta: dict | None = None) -> DataFrame:
        """Write ``df`` as a new attempt of ``stage``, commit it and read it back, which
        also cuts the lineage of everything that produced it."""
        path = f"{self.root}/{stage}/attempt-{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.commit(stage, path, meta)
        return self.spark.read.parquet(path)

    def table(self, stage: str, build) -> DataFrame:
        """The committed table of ``stage``, built and committed first if missing."""
        if self.done(stage):
            return self.read(stage)
        return self.write(stage, build())

    def value(self, stage: str, build) -> dict:
        """Committed scalars of ``stage`` (a dict), computed and committed if missing."""
        if self.done(stage):
            return self.meta(stage)
        meta = build()
        self.commit(stage, None, meta)
        return meta


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the published table ``name``.

    It has a fixed place under the shared folder, whatever produced it. The new version counts from the moment
    it is committed; until then readers get the previous one, and a failed write changes nothing.
    """
    return StageStore(spark, f"{shared_folder(spark)}/published/{name}").write("table", df)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The current version of the published table ``name``."""
    return StageStore(spark, f"{shared_folder(spark)}/published/{name}").read("table")
