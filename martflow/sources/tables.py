"""Stored tables that readers never see half done.

Every write goes to a fresh version folder under ``<root>/<table>/``. It becomes readable when the
store publishes it: a new pointer file under ``<root>/_published/`` lists the folders of every
table, and readers follow the newest pointer. The pointer is moved into place in one step, so any number
of tables change together, and a failed or running write leaves all of them as they were.

A partitioned table is a list of partition folders from one or more versions, so that a write
replaces or extends only the partitions that it holds.

``retire`` deletes replaced versions and leftovers of failed writes, as far as this store object wrote
them. Versions of other runs are never deleted here; the operator of the storage can remove
folders that the newest pointer doesn't list.

Paths go through the Hadoop FileSystem API, so the root can be any shared folder that Spark can write to.
"""

from __future__ import annotations

import json
import logging
import re
import time
import uuid
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Folder of the pointer files.
_PUBLISHED = "_published"


class EmptyInputError(RuntimeError):
    """Raised when a table that must exist has never been written."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _write_text(fs, path, text: str, overwrite: bool = False) -> None:
    stream = fs.create(path, overwrite)
    stream.write(bytearray(text.encode()))
    stream.close()


def default_root(spark: SparkSession) -> str:
    """A fresh folder for one run's tables under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
    return f"{base}/martflow/run-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: the one the cluster names in
    ``spark.checkpoint.dir``; when the session names none, a folder beside the
    stored tables under the warehouse folder (also shared), with a warning."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")
        d = f"{base}/martflow/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; checkpointing under %s", d)
    sc.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it.

    Lineage is cut, so a lost executor recomputes from the checkpoint files,
    not from the start. The rows are kept in memory/disk only while the
    checkpoint is written, so they are computed once rather than twice.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self._made: dict[str, list[str]] = {}  # versions written through this object
        self._marked: dict[str, list] = {}  # records of finished stages, too

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _names(self, path: str) -> list[str]:
        fs, p = _hadoop_path(self.spark, path)
        return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []

    # -- reading -----------------------------------------------------------
    def published(self) -> tuple[int, dict[str, dict]]:
        """Number and content of the newest pointer: for each table its folders and partition columns."""
        pointers = [n for n in self._names(f"{self.root}/{_PUBLISHED}") if n.isdigit()]
        return (int(pointers[-1]), self._load(f"{self.root}/{_PUBLISHED}/{pointers[-1]}")) if pointers else (0, {})

    def _load(self, path: str) -> dict | None:
        fs, p = _hadoop_path(self.spark, path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:  # a run stopped while it wrote this
            return None
        finally:
            stream.close()

    def exists(self, name: str) -> bool:
        return name in self.published()[1]

    def current_version(self, name: str) -> str | None:
        """The newest folder of a table; null if it was never written."""
        table = self.published()[1].get(name)
        return f"{self.table_path(name)}/{table['folders'][-1]}" if table and table["folders"] else None

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        table = self.published()[1].get(name)
        if table is None:
            raise EmptyInputError(f"table {name} has never been written under {self.root}")
        return self._read(name, table, schema)

    def read_staged(self, name: str, staged: dict) -> DataFrame:
        """The rows of a version that may not be published yet."""
        return self._read(name, staged, None)

    def _read(self, name: str, table: dict, schema: str | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        path = self.table_path(name)
        if table["partitions"]:
            reader = reader.option("basePath", path)
            if not table["folders"]:
                return self.spark.createDataFrame([], schema or table["schema"])
        df = reader.parquet(*(f"{path}/{f}" for f in table["folders"]))
        return df.drop("version") if table["partitions"] else df

    # -- writing -----------------------------------------------------------
    def stage(self, df: DataFrame, name: str, *, string_columns: Iterable[str] = (), partition_by: Iterable[str] = (),
              options: dict | None = None, replace_by: Sequence[str] = ()) -> dict:
        """Write a version of ``name`` that no reader sees before :meth:`publish`.

        ``partition_by`` lays out the version's files. With ``replace_by`` the table is made of the partitions of these columns,
        and publishing the version leaves other partitions as they are.
        """
        for c in string_columns:
            if c in df.columns:
                df = df.withColumn(c, F.col(c).cast("string"))
        stamp = f"{int(time.time() * 1_000_000):017d}-{uuid.uuid4().hex[:8]}"
        folder = f"version={stamp}" if replace_by else f"v{stamp}"
        self._made.setdefault(name, []).append(folder)
        if replace_by:  # a large partition is split over several tasks
            df = df.repartitionByRange(*replace_by, F.xxhash64(*df.columns))
        writer = df.write.mode("errorifexists").options(**(options or {}))
        parts = list(replace_by or partition_by)
        (writer.partitionBy(*parts) if parts else writer).parquet(f"{self.table_path(name)}/{folder}")
        folders = [folder]
        for _ in replace_by:
            folders = [f"{f}/{child}" for f in folders for child in self._names(f"{self.table_path(name)}/{f}") if "=" in child]
        return {"folders": folders, "partitions": list(replace_by), "schema": df._jdf.schema().toDDL()}

    def stage_files(self, name: str) -> tuple[str, dict]:
        """A new, empty version of ``name`` for files of any kind: the URI of its folder, which the caller fills before :meth:`publish`."""
        folder = f"v{int(time.time() * 1_000_000):017d}-{uuid.uuid4().hex[:8]}"
        self._made.setdefault(name, []).append(folder)
        fs, p = _hadoop_path(self.spark, f"{self.table_path(name)}/{folder}")
        fs.mkdirs(p)
        uri = fs.makeQualified(p).toString()
        return re.sub("^file:/(?!/)", "file:///", uri), {"folders": [folder], "partitions": []}

    def publish(self, staged: dict[str, dict], extend: bool = False) -> None:
        """Make staged versions the current ones, all at once. ``extend`` keeps the folders of partitioned tables and
        adds the new ones, instead of replacing the partitions that the new version holds."""
        while True:
            number, tables = self.published()
            for name, new in staged.items():
                old = tables.get(name, {"folders": [], "partitions": []})
                if new["partitions"]:
                    touched = set() if extend else {f.split("/", 1)[1] for f in new["folders"]}
                    kept = [f for f in old["folders"] if "/" in f and f.split("/", 1)[1] not in touched]
                    new = new | {"folders": [*kept, *new["folders"]]}
                tables[name] = new
            if self._point(number + 1, json.dumps(tables)):
                log.info("published %s", ", ".join(staged))
                return

    def _point(self, number: int, text: str) -> bool:
        """Move a new pointer into place; false if another run published first."""
        jvm = self.spark._jvm
        fs, draft = _hadoop_path(self.spark, f"{self.root}/{_PUBLISHED}/draft-{uuid.uuid4().hex}")
        _write_text(fs, draft, text)
        target = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_PUBLISHED}/{number:012d}")
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration())
        never_replace = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(fs.makeQualified(draft), fs.makeQualified(target), never_replace)
            return True
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if fs.exists(target):
                return False
            raise error

    def write(self, df: DataFrame, name: str, *, skip_empty: bool = False, **layout) -> str | None:
        """Replace table ``name`` with ``df``; returns its version folder.

        ``string_columns`` are stored as text whatever their type (a typed load pinning those columns). With ``skip_empty``
        an empty ``df`` leaves the old table in place and returns ``None``. See :meth:`stage` for the layout.
        """
        if skip_empty and df.isEmpty():
            log.warning("no rows for %s; the stored table is left as it was", name)
            return None
        self.publish({name: self.stage(df, name, **layout)})
        return self.current_version(name)

    def retire(self, name: str) -> int:
        """Delete versions of ``name`` that this object wrote and the newest pointer doesn't list. Call it when no
        reader of this run still uses them. Returns how many versions of the table are left on the storage."""
        used = {f.split("/", 1)[0] for f in self.published()[1].get(name, {"folders": []})["folders"]}
        for folder in [f for f in self._made.get(name, []) if f not in used]:
            fs, p = _hadoop_path(self.spark, f"{self.table_path(name)}/{folder}")
            fs.delete(p, True)
            self._made[name].remove(folder)
        return len(self._names(self.table_path(name)))

    # -- stages of a run ---------------------------------------------------
    def _marker(self, run_id: str, stage: str) -> str:
        return f"{self.root}/_runs/{run_id}/{stage}.done"

    def stage_result(self, run_id: str, stage: str) -> dict | None:
        """What a finished stage of a run left behind; null if it hasn't finished."""
        return self._load(self._marker(run_id, stage))

    def mark_stage(self, run_id: str, stage: str, result: dict) -> None:
        fs, p = _hadoop_path(self.spark, self._marker(run_id, stage))
        _write_text(fs, p, json.dumps(result), overwrite=True)
        self._marked.setdefault(run_id, []).append(p)

    def forget_run(self, run_id: str) -> None:
        """Delete the records of a finished run that this object wrote."""
        for p in self._marked.pop(run_id, []):
            p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, False)
