"""Versioned tables: change rows, an audit log and reads of past versions.

A tracked table ``name`` is three ordinary lake tables:

* ``name``           - the current rows, partitioned by a hash bucket of the
  key so a commit rewrites only the buckets its changes touch;
* ``name_changes``   - every change row with ``_version`` and ``_change_type``
  (``insert``, ``update_preimage``, ``update_postimage``, ``delete``),
  partitioned by ``_version``;
* ``name_history``   - one audit row per committed version: ``version``,
  ``timestamp``, ``operation``, ``operationParameters``, ``readVersion``.

A commit writes its change rows first (replacing that version's partition,
so a retried commit does not double them), then the new snapshot, then the
audit row.  Readers only trust versions that have an audit row.  The table
needs a unique key and one writer at a time; this is the change-table
pattern, not a transactional storage format.

Past versions are rebuilt from the change rows: drop pre-images, keep the
latest change per key up to the version (a ``max_by`` aggregate, combined
before the shuffle), drop keys whose latest change is a delete.  The oldest
change rows hold each key once, so a version made of them alone is only read.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import ts_lit
from millrace.operators.changes import update_where
from millrace.operators.upsert import BUCKET, create_keyed_table, with_bucket
from millrace.session import to_utc
from millrace.sources.lake import Lake

VERSION, CHANGE = "_version", "_change_type"
OLDEST = "millrace.oldest_version"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("operationParameters", T.StringType()),
        T.StructField("readVersion", T.LongType()),
    ]
)


class DuplicateKeyError(ValueError):
    """A write would give two rows the same key."""


class VersionNotFound(LookupError):
    """The requested version does not exist or has been expired."""


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Change rows that turn ``before`` into ``after`` (both keyed by ``key``).

    A full outer join on the key: rows only in ``after`` are inserts, rows
    only in ``before`` deletes, and rows whose values differ (compared
    NULL-safely) give a pre-image and a post-image.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in cols])
    cond = reduce(lambda x, y: x & y, [F.col(f"_b_{k}") == F.col(f"_a_{k}") for k in key])
    joined = b.join(a, cond, "full")
    in_b = F.col(f"_b_{key[0]}").isNotNull()
    in_a = F.col(f"_a_{key[0]}").isNotNull()
    same = reduce(lambda x, y: x & y, [F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")) for c in cols])
    side = F.when(in_a & ~in_b, F.array(F.lit("insert"))).when(in_b & ~in_a, F.array(F.lit("delete"))).when(
        ~same, F.array(F.lit("update_preimage"), F.lit("update_postimage"))
    )
    exploded = joined.withColumn(CHANGE, F.explode(side))
    from_after = F.col(CHANGE).isin("insert", "update_postimage")
    return exploded.select(
        *[F.when(from_after, F.col(f"_a_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in cols], CHANGE
    )


class TrackedTable:
    """A versioned lake table with a unique ``key``.

    ``generated`` maps columns to expressions recomputed on every insert and
    update; ``defaults`` maps columns to expressions that fill a column an
    insert omits (``clock`` stands for the commit time).
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        key: Sequence[str],
        generated: Mapping[str, callable] | None = None,
        defaults: Mapping[str, callable] | None = None,
        buckets: int = 64,
    ):
        self.lake = lake
        self.buckets = buckets
        self.name = name
        self.key = list(key)
        self.generated = dict(generated or {})
        self.defaults = dict(defaults or {})
        self.changes_table = f"{name}_changes"
        self.audit_table = f"{name}_history"

    # --- reading ----------------------------------------------------------
    def current(self) -> DataFrame:
        """The rows of the latest version."""
        if self._unfinished() is not None:
            # A stopped commit may have changed the stored rows already.
            return self._rebuilt(self.latest_version())
        return self._stored()

    def _audited(self) -> DataFrame:
        """Audit rows of the readable versions.

        The change table itself says which version is its oldest, so that it
        and the readable versions change in one step when history expires.
        """
        stored = {row.key: row.value for row in self.lake.properties(self.changes_table).collect()}
        return self.lake.table(self.audit_table).where(F.col("version") >= int(stored.get(OLDEST, 0)))

    def history(self) -> DataFrame:
        """One row per readable version, newest first."""
        return self._audited().orderBy(F.col("version").desc())

    def versions(self) -> list:
        """Audit rows of the readable versions (a handful of rows)."""
        return self._audited().orderBy("version").collect()

    def latest_version(self) -> int:
        rows = self.versions()
        return rows[-1].version if rows else -1

    def changes(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Change rows with ``start <= _version <= end`` (partitions pruned)."""
        df = self.lake.table(self.changes_table)
        committed = self._audited().select(F.col("version").cast("int").alias(VERSION))
        if start is not None:
            df = df.where(F.col(VERSION) >= start)
        if end is not None:
            df = df.where(F.col(VERSION) <= end)
        columns = self._stored().columns + [VERSION, CHANGE]
        return df.join(F.broadcast(committed), VERSION, "left_semi").select(*columns)

    def version_as_of(self, version: int) -> DataFrame:
        """The rows as they stood right after ``version`` committed."""
        known = {r.version for r in self.versions()}
        if version not in known:
            raise VersionNotFound(f"{self.name} has no readable version {version}")
        if version == max(known):
            return self.current()
        return self._rebuilt(version)

    def _stored(self) -> DataFrame:
        return self.lake.table(self.name).drop(BUCKET)

    def _rebuilt(self, version: int) -> DataFrame:
        """The rows of ``version``, from the change rows up to it."""
        columns = self._stored().columns
        rows = self.changes(end=version).where(F.col(CHANGE) != "update_preimage")
        if len([v for v in self._change_versions() if v <= version]) < 2:
            return rows.where(F.col(CHANGE) != "delete").select(*columns)
        others = [c for c in columns if c not in self.key] + [CHANGE]
        latest = rows.groupBy(*self.key).agg(
            F.max_by(F.struct(*others), F.col(VERSION)).alias("_row")
        )
        return (
            latest.where(F.col("_row." + CHANGE) != "delete")
            .select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in others if c != CHANGE])
            .select(*columns)
        )

    def timestamp_as_of(self, moment) -> DataFrame:
        """The rows of the latest version committed at or before ``moment``."""
        found = (
            self._audited()
            .where(F.col("timestamp") <= ts_lit(moment))
            .agg(F.max("version"))
            .first()[0]
        )
        if found is None:
            raise VersionNotFound(f"{self.name} has no version committed at or before {moment}")
        return self.version_as_of(found)

    # --- writing ----------------------------------------------------------
    def create(self, schema: T.StructType, clock, parameters: Mapping | None = None) -> None:
        """Create the table empty as version 0."""
        change_schema = T.StructType(
            schema.fields + [T.StructField(VERSION, T.IntegerType()), T.StructField(CHANGE, T.StringType())]
        )
        create_keyed_table(self.lake, self.name, schema, self.key, self.buckets)
        self.lake.create_empty(self.changes_table, change_schema, partition_by=(VERSION,))
        self.lake.create_empty(self.audit_table, AUDIT_SCHEMA)
        self._audit(0, clock, "CREATE TABLE", parameters or {}, None)

    def insert(self, rows: DataFrame, clock, parameters: Mapping | None = None) -> int:
        """Append ``rows`` (columns by name; omitted ones take their defaults).

        Raises :class:`DuplicateKeyError`, leaving no new version, if a key
        would occur twice.
        """
        self._undo_unfinished()
        schema = self._stored().schema
        filled = rows
        for col, make in self.defaults.items():
            if col not in rows.columns:
                filled = filled.withColumn(col, make(clock))
        for field in schema.fields:
            if field.name not in filled.columns:
                filled = filled.withColumn(field.name, F.lit(None))
        new = self._generate(filled.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), F.lit(True))
        return self._commit(
            "WRITE",
            clock,
            parameters or {"mode": "Append"},
            new.withColumn(CHANGE, F.lit("insert")),
            validate=self._check_unique,
        )

    def update(self, condition: Column, assignments: Mapping[str, Column], clock, parameters=None) -> int:
        """``UPDATE``: set ``assignments`` where ``condition`` holds (NULL does not)."""
        self._undo_unfinished()
        before_rows = self._stored().where(F.coalesce(condition, F.lit(False)))
        # Both images come from one read of the row.
        both = F.explode(F.array(F.lit("update_preimage"), F.lit("update_postimage")))
        images = before_rows.withColumn(CHANGE, both)
        after = F.col(CHANGE) == "update_postimage"
        change_rows = self._generate(update_where(images, after, assignments), after)
        return self._commit("UPDATE", clock, parameters or {}, change_rows)

    def delete(self, condition: Column, clock, parameters=None) -> int:
        """``DELETE``: remove rows where ``condition`` holds (NULL does not)."""
        self._undo_unfinished()
        gone = self._stored().where(F.coalesce(condition, F.lit(False))).withColumn(CHANGE, F.lit("delete"))
        return self._commit("DELETE", clock, parameters or {}, gone)

    def restore(self, version: int, clock) -> int:
        """Make the rows of ``version`` current again, as a new version."""
        self._undo_unfinished()
        target = self.version_as_of(version)
        change_rows = diff_rows(self._stored(), target, self.key)
        return self._commit("RESTORE", clock, {"version": version}, change_rows)

    def expire(self, keep_from: int) -> None:
        """Fold every version below ``keep_from`` into one baseline.

        The rows of ``keep_from`` become insert rows tagged ``keep_from``;
        later change rows stay in their files.  Versions below ``keep_from``
        stop being readable; ``keep_from`` and later read exactly as before.
        The baseline is written to a new folder and swapped in, together with
        the number of the oldest version; audit rows below it no longer
        count, whether they have been removed yet or not.
        """
        self._undo_unfinished()
        baseline = self.version_as_of(keep_from).withColumns(
            {VERSION: F.lit(keep_from), CHANGE: F.lit("insert")}
        )
        later = [{VERSION: version} for version in self._change_versions() if version > keep_from]
        self.lake.replace_partitions(baseline, self.changes_table, later, {OLDEST: str(keep_from)})
        self.lake.replace(self._audited(), self.audit_table)

    def expire_older_than(self, retain: dt.timedelta, clock) -> None:
        """Expire versions committed more than ``retain`` before ``clock``;
        the latest version always stays readable."""
        bounds = self._audited().agg(
            F.min("version").alias("first"),
            F.max("version").alias("last"),
            F.min(F.when(F.col("timestamp") >= ts_lit(to_utc(clock) - retain), F.col("version"))).alias("kept"),
        ).first()
        keep_from = bounds.kept if bounds.kept is not None else bounds.last
        if keep_from > bounds.first:
            self.expire(keep_from)

    # --- internals ----------------------------------------------------------
    def _generate(self, df: DataFrame, changed: Column) -> DataFrame:
        """Compute the generated columns anew in the rows where ``changed`` holds."""
        if not self.generated:
            return df
        types = {f.name: f.dataType for f in df.schema.fields}
        return df.withColumns(
            {c: F.when(changed, make().cast(types[c])).otherwise(F.col(c)) for c, make in self.generated.items()}
        )

    def _change_versions(self) -> list[int]:
        """The versions that have change rows."""
        partitions = self.lake.spark.sql(f"SHOW PARTITIONS {self.lake.qualified(self.changes_table)}").collect()
        return [int(row[0].partition("=")[2]) for row in partitions]

    def _unfinished(self) -> int | None:
        """The version whose change rows a stopped commit left behind, if any."""
        newest = max(self._change_versions(), default=-1)
        return newest if newest > self.latest_version() else None

    def _undo_unfinished(self) -> None:
        """Give the key buckets that a stopped commit touched the rows of the latest version again."""
        version = self._unfinished()
        if version is None:
            return
        left = self.lake.table(self.changes_table).where(F.col(VERSION) == version)
        touched = with_bucket(left.select(*self.key), self.key, self.buckets)
        buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
        rows = with_bucket(self._rebuilt(self.latest_version()), self.key, self.buckets)
        self._write_buckets(rows.where(F.col(BUCKET).isin(buckets)), buckets)
        self.lake.drop_partitions(self.changes_table, [{VERSION: version}])

    def _write_buckets(self, rows: DataFrame, buckets: list[int]) -> None:
        """Replace the rows of ``buckets``."""
        filled = {row[BUCKET] for row in self.lake.overwrite_partitions(rows, self.name)}
        self.lake.drop_partitions(self.name, [{BUCKET: b} for b in buckets if b not in filled])

    def _check_unique(self, written: DataFrame, buckets: list[int]) -> None:
        """Any key seen twice among the new keys and the current keys of their
        ``buckets`` fails; buckets the new rows do not reach are not read."""
        stored = self.lake.table(self.name).where(F.col(BUCKET).isin(buckets)).select(*self.key)
        keys = stored.unionByName(written.select(*self.key))
        if keys.groupBy(*self.key).count().where(F.col("count") > 1).limit(1).count():
            raise DuplicateKeyError(f"{self.name}: key {self.key} would not be unique")

    def _commit(self, operation, clock, parameters, change_rows: DataFrame, validate=None) -> int:
        """Commit one version.

        1. The change rows are written to the version's partition (a retry
           replaces it); they stay invisible until step 3.
        2. In the key buckets the version touches, the current rows become
           the old ones minus every updated or deleted key, plus the inserts
           and post-images read back from the stored change rows (so the
           change is computed once); other buckets keep their files.  Inserts
           bring only new keys, so they alone leave the old rows as they are.
        3. The audit row makes the version visible.

        If a commit stops on the way, readers see the version before it, and
        the next write first takes back what it left.
        """
        version = self.latest_version() + 1
        columns = self._stored().columns
        changes = change_rows.select(*columns, F.lit(version).alias(VERSION), CHANGE)
        self.lake.overwrite_partitions(changes, self.changes_table)
        written = self.lake.table(self.changes_table).where(F.col(VERSION) == version).drop(VERSION)
        changed = with_bucket(written.where(F.col(CHANGE) != "update_preimage"), self.key, self.buckets)
        touched = changed.select(BUCKET, CHANGE).distinct().collect()
        buckets = sorted({row[BUCKET] for row in touched})
        if validate is not None:
            try:
                validate(written, buckets)
            except Exception:
                self.lake.drop_partitions(self.changes_table, [{VERSION: version}])
                raise
        if buckets:
            rows = self.lake.table(self.name).where(F.col(BUCKET).isin(buckets))
            if any(row[CHANGE] != "insert" for row in touched):
                replaced = changed.where(F.col(CHANGE) != "insert").select(*self.key, BUCKET)
                rows = rows.join(replaced, self.key + [BUCKET], "left_anti")
            landed = changed.where(F.col(CHANGE) != "delete").select(*columns, BUCKET)
            self._write_buckets(rows.unionByName(landed), buckets)
        self._audit(version, clock, operation, parameters, version - 1)
        return version

    def _audit(self, version, clock, operation, parameters, read_version) -> None:
        spark = self.lake.spark
        row = spark.createDataFrame(
            [(version, to_utc(clock), operation, json.dumps(parameters, sort_keys=True), read_version)],
            AUDIT_SCHEMA,
        )
        self.lake.append(row, self.audit_table)
