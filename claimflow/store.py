"""Where the load writes its tables, and how a table is replaced whole.

Tables live under a root folder on the cluster's shared file system, by
default a fresh folder below the session's ``spark.checkpoint.dir``. Every
attempt at a write has a folder of its own. Spark's job commit puts the
``_SUCCESS`` marker there only when every task has committed, and readers see
no folder without it. A write that fails part way therefore never becomes
visible, and the next attempt isn't hindered by what it left.

Upserted tables are read in their newest version. Appended tables are read as
all their batches together; a batch that was committed once is not written
again, so a stream may replay it.

A table may be declared before its first load. Every write is then held against the
declaration. Ids for new rows of an appended table start above those of all earlier
batches; each batch records its last id, so no row of an earlier one is read for that.

Nothing here deletes files: old versions remain until their owner removes
them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
_DECLARED = "_declared.json"
#: In the name of a batch whose rows got ids, and of the file that then completes it.
_NUMBERED, _LAST_ID = "~ids", "_last_id-"


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``, or the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/work").rstrip("/")


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(conf)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "TableStore":
        return cls(spark, f"{work_root(spark)}/{name}-{uuid.uuid4().hex}")

    def _children(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, folder: str) -> bool:
        return self._fs.exists(self._path(f"{folder}/{SUCCESS}")) and (not folder.endswith(_NUMBERED) or self._last_id(folder) is not None)

    def _last_id(self, folder: str) -> int | None:
        marks = [s.getPath().getName() for s in self._fs.globStatus(self._path(f"{folder}/{_LAST_ID}*"))]
        return int(marks[0].removeprefix(_LAST_ID)) if marks else None

    def create(self, table: str, columns: T.StructType, version: T.StructType = T.StructType()) -> None:
        """Declare a table's columns, types and required (not nullable) values, unless it is declared already.

        ``version`` has further columns by which the load compares versions of a row.
        """
        path = self._path(f"{self.root}/{table}/{_DECLARED}")
        if not self._fs.exists(path):
            fields = [*columns, *(T.StructField(f.name, f.dataType, f.nullable, {"version": True}) for f in version)]
            out = self._fs.create(path, False)
            out.write(bytearray(T.StructType(fields).json().encode()))
            out.close()

    def declared(self, table: str) -> T.StructType | None:
        """The table's declaration, or None; version columns have ``version`` in their metadata."""
        path = self._path(f"{self.root}/{table}/{_DECLARED}")
        if not self._fs.exists(path):
            return None
        file = self._fs.open(path)
        try:
            return T.StructType.fromJson(json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")))
        finally:
            file.close()

    def _conforming(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the declared columns. Unknown, missing or mistyped columns raise; so do nulls in required ones, once written."""
        declared = self.declared(table)
        if declared is None:
            return df
        given = {f.name: f.dataType for f in df.schema}
        wrong = [f"{name} is unknown" for name in given if name not in declared.names]
        wrong += [f"{f.name} is missing" for f in declared if f.name not in given]
        wrong += [f"{f.name} is {given[f.name].simpleString()}, not {f.dataType.simpleString()}" for f in declared if given.get(f.name, f.dataType) != f.dataType]
        if wrong:
            raise ValueError(f"{table}: {', '.join(wrong)}")
        return df.select(*(F.col(f.name) if f.nullable else F.coalesce(f.name, F.raise_error(F.lit(f"{table}: {f.name} is required"))).alias(f.name) for f in declared))

    def _empty(self, table: str) -> DataFrame | None:
        declared = self.declared(table)
        return None if declared is None else self.spark.createDataFrame([], declared)

    def _attempts(self, table: str, kind: str) -> dict[str, str]:
        """Name of each version or batch, and the folder of its first committed attempt."""
        found: dict[str, str] = {}
        for folder in self._children(f"{self.root}/{table}"):
            path = f"{self.root}/{table}/{folder}"
            if folder.startswith(f"{kind}=") and self._committed(path):
                found.setdefault(folder[len(kind) + 1:].removesuffix(_NUMBERED).rsplit("~", 1)[0], path)
        return found

    def exists(self, table: str) -> bool:
        return bool(self._attempts(table, "v") or self._attempts(table, "batch"))

    def read(self, table: str) -> DataFrame | None:
        """The current version of an upserted table; before its first load, no rows if it is declared, else None."""
        versions = self._attempts(table, "v")
        return self.spark.read.parquet(versions[max(versions)]) if versions else self._empty(table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the table's next version; visible only once fully committed."""
        number = int(max(self._attempts(table, "v"), default="0")) + 1
        self._conforming(table, df).write.option("compression", "zstd").parquet(f"{self.root}/{table}/v={number:010d}~{uuid.uuid4().hex}")

    def append(self, table: str, df: DataFrame, batch: str | None = None, id_column: str | None = None) -> None:
        """Add ``df`` as a batch of an appended table, unless that batch is there already.

        ``id_column`` names a column of new 64-bit ids, unique in the table, to be put before the others.
        """
        name, batches = batch or uuid.uuid4().hex, self._attempts(table, "batch")
        if name in batches:
            return
        folder = f"{self.root}/{table}/batch={name}~{uuid.uuid4().hex}"
        if id_column is None:
            self._conforming(table, df).write.option("compression", "zstd").parquet(folder)
            return
        last = max((self._last_id(b) or 0 for b in batches.values() if b.endswith(_NUMBERED)), default=0)
        numbered = self._conforming(table, df.select((F.lit(last + 1) + F.monotonically_increasing_id()).alias(id_column), "*"))
        numbered.write.option("compression", "zstd").parquet(folder + _NUMBERED)
        highest = self.spark.read.schema(numbered.schema).parquet(folder + _NUMBERED).agg(F.max(id_column)).first()[0]
        self._fs.create(self._path(f"{folder}{_NUMBERED}/{_LAST_ID}{highest or last}"), False).close()

    def read_appended(self, table: str) -> DataFrame | None:
        """All batches of an appended table; before the first, no rows if it is declared, else None."""
        batches = self._attempts(table, "batch")
        return self.spark.read.parquet(*batches.values()) if batches else self._empty(table)


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the session's shared folder and read back, for jobs that read them several times."""
    store = TableStore.fresh(rows.sparkSession, name)
    store.replace("rows", rows)
    return store.read("rows")
