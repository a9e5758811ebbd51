"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

Documents are taken in batches, the highest doc_ids first. Each batch
anti-joins its line hashes against the sorted runs on disk, which drops the
lines whose fate is settled (held by enough documents, the keeper known), and
adds the others as a run of its own. When a level holds ``FANOUT`` runs they
are compacted into one run of the next level, so a batch always meets a few
sorted runs, however many batches came before.

Lines are told apart by a 64-bit hash of their key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.staging import new_folder, stored
from millrace.llm.memory import forget
from millrace.llm.words import flattened, free_name

FANOUT = 4
LEAST_BATCHES = 4
# A few hundred tasks of the size that a cluster's executors sort in memory.
BATCH_LINES = 4_000_000_000


class LineRuns:
    """Sorted runs of (line, n_docs, keeper): how many documents of a batch hold a line, and the largest doc_id."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark = spark
        self.min_docs = min_docs
        self.levels: list[list[str]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of distinct (doc_id, line) rows; its doc_ids must not exceed those of earlier batches."""
        counts = lines.groupBy("line").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        if (runs := self.read()) is not None:
            counts = counts.join(runs.where(F.col("n_docs") >= self.min_docs).select("line"), "line", "left_anti")
        self._write(counts, 0)

    def read(self) -> DataFrame | None:
        """All runs; a line may have a row in each."""
        paths = [path for level in self.levels for path in level]
        return self.spark.read.schema("line long, n_docs long, keeper long").parquet(*paths) if paths else None

    def repeated(self) -> DataFrame:
        """The lines that at least ``min_docs`` documents hold, with the document that keeps them."""
        return _merged(self.read()).where(F.col("n_docs") >= self.min_docs)

    def _write(self, run: DataFrame, level: int) -> None:
        path = new_folder(self.spark, f"line-run-{level}")
        run.sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(_merged(self.spark.read.parquet(*full)), level + 1)


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))


def line_keys(lines: pa.Array) -> pa.Array:
    """Lines without ASCII white space at the ends and with A-Z in lower case."""
    return pc.ascii_lower(pc.ascii_trim(lines, characters=" \t\n\x0b\x0c\r"))


def _hashes(keys: pa.Array) -> list[int]:
    """Signed 64-bit hashes."""
    return [x - (1 << 64) if x >> 63 else x for x in map(xxhash.xxh3_64_intdigest, keys.cast(pa.binary()).to_pylist())]


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """The distinct line hashes of each row of ``docs`` (doc_id, text) whose key has ``min_chars`` characters."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            keys, rows = flattened(pc.split_pattern(batch["text"].cast(pa.large_string()), "\n"))
            keys = line_keys(keys)
            long = pc.greater_equal(pc.utf8_length(keys), min_chars)
            rows = pc.filter(pa.array(rows), long)
            found = pa.table([rows, pc.take(batch["doc_id"], rows), pa.array(_hashes(pc.filter(keys, long)), pa.int64())], ["row", "doc_id", "line"])
            found = found.group_by(["row", "doc_id", "line"]).aggregate([]).select(["doc_id", "line"]).combine_chunks()
            yield from found.to_batches()

    return docs.select("doc_id", "text").mapInArrow(lines, "doc_id long, line long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batch_lines: int = BATCH_LINES) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents hold from all but the largest doc_id that holds them.

    Lines are parts between line feeds; two are the same if their keys are
    (`line_keys`), and keys of fewer than ``min_chars`` characters stay.
    Returns all columns of ``docs`` with the new text, plus n_lines and
    n_dropped, whose names replace columns of the same name. A null text
    counts as one empty line and stays null. Rows that repeat a doc_id count
    as a document each and lose the same lines; a null doc_id ranks lowest.
    The documents are taken in batches of about ``batch_lines`` lines, or in
    ``LEAST_BATCHES`` if they have fewer; the result is the same.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    # -2**63 stands for a null doc_id, so that it joins and ranks lowest.
    key, drops = (free_name(docs.columns, x) for x in ("line_doc", "dropped_lines"))
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    lines = stored(document_lines(keyed.select(F.col(key).alias("doc_id"), "text").where("text is not null"), min_chars), "document-lines")
    batches = max(LEAST_BATCHES, -(-lines.count() // batch_lines))
    bounds = sorted(set(lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.1 / batches)), reverse=True)
    runs, upper = LineRuns(spark, min_docs), None
    for lower in [*(int(x) for x in bounds), None]:
        batch = lines if upper is None else lines.where(F.col("doc_id") < upper)
        runs.add(batch if lower is None else batch.where(F.col("doc_id") >= lower))
        upper = lower
    repeated = stored(runs.repeated(), "repeated-lines")
    dropped = lines.join(repeated, "line").where(F.col("doc_id") < F.col("keeper"))
    dropped = dropped.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line").alias(drops))
    kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
    schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in kinds.items()) + ", n_lines long, n_dropped long"

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch["text"], batch[drops], strict=True):
                kept = lines = (text.as_py() or "").split("\n")
                if drop.is_valid:
                    drop = set(drop.as_py())
                    kept = [x for x, line in zip(lines, _hashes(line_keys(pa.array(lines, pa.large_string()))), strict=True) if line not in drop]
                texts.append("\n".join(kept) if text.is_valid else None)
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            names = [*kinds, "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([new[x] if x in new else batch[x] for x in names], names)

    return keyed.join(dropped, key, "left").drop(key).mapInArrow(without, schema)


def line_digests(docs: DataFrame) -> DataFrame:
    """What `drop_repeated_lines` did to each document: line counts and the SHA-256 of what it kept."""
    kept = drop_repeated_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
