"""Tables that are replaced without readers ever seeing half a write.

Spark writes new rows to a folder of their own. Then a small pointer file names the folders
that make up the table from now on, and the table's SQL view is pointed at them. A run that
stops before that changes nothing and needs no cleanup. Earlier folders stay; removing them
is up to whoever runs the warehouse. Of two writers that start from the same version, the
second fails.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A table without partitions is one piece of this name.
WHOLE = "all"


@dataclass(frozen=True)
class Version:
    """What a table holds: its columns, and the folder of each piece. `number` counts the versions from 1."""

    number: int
    schema: T.StructType
    pieces: dict[str, str]


class ManagedTable:
    """A Parquet table at `path`. With `partition_col`, each of its values is a piece that can be replaced alone.

    `name`, if given, is the SQL name that always shows the newest version.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str | None = None, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col
        self.name = name

    def _path(self, *parts: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def _files(self) -> JavaObject:
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def current(self) -> Version | None:
        """The newest version, or None if nothing was ever saved."""
        found = self._files().globStatus(self._path("_versions", "*.json"))
        if not found:
            return None
        newest = max((file.getPath() for file in found), key=lambda path: path.getName())
        stream = self._files().open(newest)
        try:
            content = json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
        return Version(int(newest.getName().split(".")[0]), T.StructType.fromJson(content["schema"]), content["pieces"])

    def read(self) -> DataFrame | None:
        """The rows of the newest version, or None if nothing was ever saved."""
        version = self.current()
        return None if version is None else self._rows(version.schema, version.pieces)

    def _rows(self, schema: T.StructType, pieces: dict[str, str]) -> DataFrame:
        if not pieces:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*sorted(pieces.values()))

    def stage(self, df: DataFrame, piece: object = WHOLE) -> StagedWrite:
        """Write `df` completely without changing the table. Without partitions it is one piece, named `piece`."""
        folder = f"data/{uuid.uuid4().hex}"
        if not self.partition_col:
            df.write.parquet(f"{self.path}/{folder}")
            return StagedWrite(self, df.schema, {str(piece): f"{self.path}/{folder}"})
        df.withColumn("__piece", F.col(self.partition_col)).write.partitionBy("__piece").parquet(f"{self.path}/{folder}")
        names = [file.getPath().getName() for file in self._files().globStatus(self._path(folder, "__piece=*"))]
        return StagedWrite(self, df.schema, {unquote(n.removeprefix("__piece=")): f"{self.path}/{folder}/{n}" for n in names})

    def replace(self, df: DataFrame, piece: object = WHOLE) -> None:
        """Replace the whole table with `df`."""
        self.stage(df, piece).commit_replace()

    def replace_pieces(self, df: DataFrame) -> None:
        """Replace the pieces that `df` has rows of; others stay as they are."""
        self.stage(df).commit_pieces()

    def replace_piece(self, piece: object, df: DataFrame) -> None:
        """Make `df` the piece of that name, such as the rows of one batch; others stay as they are."""
        self.stage(df, piece).commit_pieces()

    def takes_pieces(self, schema: T.StructType) -> bool:
        """Whether rows of `schema` can replace single pieces: the columns are the same, and all rows are in pieces."""
        version = self.current()
        return version is not None and same_columns(version.schema, schema) and not (self.partition_col and WHOLE in version.pieces)

    def adopt(self, existing_path: str) -> None:
        """Make existing Parquet files, such as an earlier system's table, the first version. They stay as they are."""
        if self.current() is not None:
            raise ValueError(f"{self.path} already has versions")
        self.switch(self.spark.read.parquet(existing_path).schema, {WHOLE: existing_path})

    def switch(self, schema: T.StructType, pieces: dict[str, str], since: int = 0) -> None:
        """Let readers see `pieces` from now on. Fails if the newest version is no longer `since`."""
        files, new = self._files(), self._path("_versions", f"_{uuid.uuid4().hex}")
        stream = files.create(new)
        stream.write(json.dumps({"schema": schema.jsonValue(), "pieces": pieces}).encode())
        stream.close()
        target = self._path("_versions", f"{since + 1:09d}.json")
        if files.exists(target) or not files.rename(new, target):
            raise RuntimeError(f"another run has changed {self.path} meanwhile")
        self.publish()

    def publish(self) -> None:
        """Point the table's SQL name at the newest version; drop it if there is none."""
        if not self.name:
            return
        version = self.current()
        if version is None:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
            return
        columns = ", ".join(f"`{field.name}`" for field in version.schema)
        folders = sorted(version.pieces.values())
        if len(folders) > 1:
            folders = [f"{self.path}/{{{','.join(folder.removeprefix(f'{self.path}/') for folder in folders)}}}"]
        empty = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in version.schema)
        rows = f"{columns} FROM parquet.`{folders[0]}`" if folders else f"{empty} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {rows}")


@dataclass(frozen=True)
class StagedWrite:
    """Completely written rows that are not yet part of their table."""

    table: ManagedTable
    schema: T.StructType
    pieces: dict[str, str]

    def read(self) -> DataFrame:
        return self.table._rows(self.schema, self.pieces)

    def commit_replace(self) -> None:
        """Make these rows the whole table."""
        version = self.table.current()
        self.table.switch(self.schema, self.pieces, version.number if version else 0)

    def commit_pieces(self) -> None:
        """Make these rows part of the table, in place of its pieces of the same names."""
        version = self.table.current()
        if version and not self.table.takes_pieces(self.schema):
            raise ValueError("the columns or pieces differ; replace the whole table instead")
        self.table.switch(self.schema, {**(version.pieces if version else {}), **self.pieces}, version.number if version else 0)


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """Same column names, order and types (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def ensure_namespace(spark: SparkSession, name: str, location: str) -> str:
    """Create the namespace (database) if missing; return its table folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return location.rstrip("/")
