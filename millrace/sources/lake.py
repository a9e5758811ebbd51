"""The lake: catalog tables whose files live under one root folder.

Every write goes to a new folder under ``<root>/<table>/`` and the catalog
entry is then pointed at it, so a table can be rebuilt from itself, a
half-written replacement is never visible, and a rerun never trips over
files left by an earlier session.  Single partitions are replaced in the same
way: written to a new folder first, then switched to it one by one.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import checkpoint_root, ensure_utc

_write_seq = itertools.count()

# What Spark's reader of whole files gives for each file, besides its partition values.
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"

# Folders that this process has created; nothing else is ever deleted or replaced.
_own_folders: set[str] = set()


def schema_ddl(schema: StructType) -> str:
    """Column list of ``schema`` as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _props_sql(properties: Mapping[str, str]) -> str:
    items = ", ".join(
        f"'{_quote(k)}' = '{_quote(str(v))}'" for k, v in properties.items()
    )
    return f"TBLPROPERTIES ({items})"


def _plain(path: str) -> str:
    """``path`` without a ``file:`` scheme and with one leading slash."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    return "/" + path.lstrip("/")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class Lake:
    """A database of Parquet catalog tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "shop"):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        if not spark.sparkContext.getCheckpointDir():
            # Jobs cut lineage with checkpoint(); a session without a
            # checkpoint folder gets one inside the lake's (shared) root.
            spark.sparkContext.setCheckpointDir(f"{self.root}/_spark_checkpoints")
        # The database's own folder lives in the lake too, not in the
        # session's default warehouse.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(self.root)}/_catalog'")

    @classmethod
    def scratch(cls, spark: SparkSession, database: str = "shop") -> "Lake":
        """A lake of its own: a new folder under the session's checkpoint
        directory and a database ``<database>_<token>``, so jobs running side
        by side in one session never see each other's tables."""
        token = uuid.uuid4().hex[:12]
        return cls(spark, f"{checkpoint_root(spark)}/lake-{token}", f"{database}_{token}")

    # names and paths -------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def new_location(self, table: str) -> str:
        location = f"{self.root}/{table}/w{next(_write_seq):05d}-{uuid.uuid4().hex[:8]}"
        _own_folders.add(location)
        return location

    def exists(self, table: str) -> bool:
        """Whether ``table`` is in the catalog *and* stored under this lake's root.

        Lakes may share a database name; an entry left by another lake (an
        earlier run, say) does not count and is replaced on the next write.
        """
        if not self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return False
        location = self.location(table)
        return location is not None and _plain(location).startswith(_plain(self.root) + "/")

    def table(self, table: str) -> DataFrame:
        """The stored table, with its file listing refreshed: writers in other
        sessions (such as a stream's micro-batches) may have added files."""
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def stream(self, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """The stored table as a stream: its rows now, then those appended to it."""
        return self.spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).table(self.qualified(table))

    def location(self, table: str, partition: Mapping[str, object] | None = None) -> str:
        """The folder of ``table``, or of one ``partition`` of it."""
        spec = f"PARTITION ({self._partition_values(partition)})" if partition else ""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)} {spec}")
        found = rows.where("col_name = 'Location'").select("data_type").first()
        return found[0] if found else None

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    def create_view(self, view: str, query: str) -> DataFrame:
        """Create (or replace) a catalog view; it reads its tables anew each time."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.spark.table(self.qualified(view))

    # writes ----------------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
        location: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Replace ``table`` (rows and schema) with ``df``; return the stored table.

        The rows are written to a new folder first; the catalog entry moves
        to it only after the write has committed.  ``location`` names that
        folder, which must not exist yet.  ``arranged`` keeps the rows of a
        partitioned table in the tasks and the order that ``df`` has them in.
        """
        location = location or self.new_location(table)
        if partition_by and not arranged:
            # Gather each partition's rows into few tasks (adaptive execution splits
            # hot partitions and merges small ones), so a partition is a few
            # right-sized files rather than one small file per task.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(location)
        self.register(table, df.schema, location, partition_by, properties)
        return self.table(table)

    def register(
        self,
        table: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        recover: bool = True,
    ) -> None:
        """Point the catalog entry of ``table`` at the files in ``location``."""
        name = self.qualified(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        parts = ""
        if partition_by:
            parts = "PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        props = _props_sql(properties) if properties else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({schema_ddl(schema)}) USING parquet {parts} "
            f"LOCATION '{_quote(location)}' {props}"
        )
        if partition_by and recover:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def create_empty(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create ``table`` empty with ``schema`` in a new folder."""
        self.register(table, schema, self.new_location(table), partition_by, properties, recover=False)
        return self.table(table)

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` (columns matched by name) to an existing table."""
        target = self.table(table)
        df.select(*target.columns).write.insertInto(self.qualified(table))

    def write_folder(self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet to a folder that the caller names.

        Files that this process wrote there before are replaced. A folder that
        exists already otherwise is refused: its files may be someone else's.
        """
        folder = folder.rstrip("/")
        mode = "overwrite" if folder in _own_folders else "errorifexists"
        df.write.mode(mode).partitionBy(*partition_by).parquet(folder)
        _own_folders.add(folder)

    def discard(self, folder: str) -> None:
        """Delete a folder, or a part of one, that this process has created."""
        if not any(folder == own or folder.startswith(f"{own}/") for own in _own_folders):
            raise ValueError(f"not a folder of this run: {folder}")
        store, path = self._in_store(folder)
        store.delete(path, True)

    def subfolders(self, folder: str) -> list[str]:
        """Names of the folders in ``folder``; none if it doesn't exist."""
        store, path = self._in_store(folder)
        return [x.getPath().getName() for x in store.listStatus(path) if x.isDirectory()] if store.exists(path) else []

    def _in_store(self, folder: str):
        """The store that holds ``folder`` and its path there."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def overwrite_partitions(self, df: DataFrame, table: str, location: str | None = None) -> list[Row]:
        """Replace only the partitions of ``table`` that ``df`` has rows for; return their values.

        The rows are written to a new folder (``location``, if given), which ``df`` may be read beside.
        Only when it is complete do the catalog's partitions move there, one
        after another, so a stop at any point leaves each partition with
        either its old rows or its new ones.
        """
        parts = self.partition_columns(table)
        schema = self.table(table).schema
        location = location or self.new_location(table)
        df.select(*schema.names).write.partitionBy(*parts).parquet(location)
        written = self._written_partitions(location, StructType([schema[c] for c in parts]))
        stored = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()}
        added = []
        for values, folder in written:
            if "/".join(folder.split("/")[-len(parts):]) in stored:
                spec = f"PARTITION ({self._partition_values(values)})"
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} {spec} SET LOCATION '{_quote(folder)}'")
            else:
                added.append((values, folder))
        self._add_partitions(table, added)
        return [Row(**values) for values, _ in written]

    def _add_partitions(self, table: str, folders: Iterable[tuple[Mapping[str, object], str]]) -> None:
        """Add partitions, given by their values and the folder of their files, in one step."""
        added = [f"PARTITION ({self._partition_values(values)}) LOCATION '{_quote(folder)}'" for values, folder in folders]
        if added:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {' '.join(added)}")

    def _written_partitions(self, location: str, parts: StructType) -> list[tuple[dict[str, object], str]]:
        """The values of each partition written to ``location``, and its folder.

        They come from the list of files; no file is opened and no row is read.
        """
        if not self.subfolders(location):
            return []
        files = self.spark.read.format("binaryFile").schema(f"{FILE_COLUMNS}, {schema_ddl(parts)}").load(location)
        paths = files.groupBy(*parts.names).agg(F.min(F.col("_metadata.file_path")).alias("_path")).collect()
        return [({c: row[c] for c in parts.names}, unquote(row["_path"]).rpartition("/")[0]) for row in paths]

    def replace_partitions(
        self, df: DataFrame, table: str, kept: Iterable[Mapping[str, object]], properties: Mapping[str, str]
    ) -> None:
        """Replace all partitions of ``table`` but those ``kept`` with the rows of ``df``, which has none for these.

        Kept partitions stay in their files.  A new catalog entry is completed
        first and then takes the place of the old one, so that partitions and
        ``properties`` change together.
        """
        parts = self.partition_columns(table)
        schema = self.table(table).schema
        location = self.new_location(table)
        df.select(*schema.names).write.partitionBy(*parts).parquet(location)
        written = self._written_partitions(location, StructType([schema[c] for c in parts]))
        following = f"{table}_following"
        self.register(following, schema, location, parts, properties, recover=False)
        self._add_partitions(following, written + [(values, self.location(table, values)) for values in kept])
        self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(following)} RENAME TO {self.qualified(table)}")

    @staticmethod
    def _partition_values(spec: Mapping[str, object]) -> str:
        return ", ".join(f"`{k}` = " + ("null" if v is None else f"'{_quote(str(v))}'") for k, v in spec.items())

    def drop_partitions(self, table: str, specs: Iterable[Mapping[str, object]]) -> None:
        """Drop the listed partitions from the catalog entry of ``table``."""
        for spec in specs:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS PARTITION ({self._partition_values(spec)})"
            )

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        """Add or change table properties without rewriting rows."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET {_props_sql(properties)}")

    def properties(self, table: str) -> DataFrame:
        """User-set properties of ``table`` as (key, value) rows."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}")

    def count(self, table: str) -> int:
        return self.table(table).count()


class MaterializedView:
    """A stored aggregate with the query that builds it.

    ``refresh()`` recomputes the query and replaces the stored rows; readers
    use ``read()`` (the stored table) and never recompute the query.
    """

    def __init__(self, lake: Lake, name: str, build, partition_by: Sequence[str] = ()):
        self.lake = lake
        self.name = name
        self.build = build
        self.partition_by = tuple(partition_by)

    def refresh(self) -> DataFrame:
        return self.lake.replace(self.build(), self.name, partition_by=self.partition_by)

    def read(self) -> DataFrame:
        return self.lake.table(self.name)

    def drop(self) -> None:
        self.lake.spark.sql(f"DROP TABLE IF EXISTS {self.lake.qualified(self.name)}")
