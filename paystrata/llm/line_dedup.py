"""Incremental line-level deduplication across documents.

Previously seen line hashes are stored in runs: tables with identical bucketing and sort order. Each
new batch is sort-merge anti-joined against the runs, so only the batch is shuffled and sorted,
never the history. The remaining hashes become a level-0 run. Every ``fanout`` runs of a level are
compacted into one run of the next, which keeps the run count logarithmic in the number of batches.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from paystrata.llm.documents import (
    KEY,
    join_document_results,
    key_columns,
    text_or_empty,
)
from paystrata.llm.staging import store, writing
from paystrata.operators.joins import join_parent
from paystrata.sources import files
from paystrata.sources.parquet import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS

WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineIndex:
    """Persistent index mapping each line hash to the first document that contains it.

    Run ``n`` of level ``k`` covers ``fanout**k`` batches starting at batch ``n * fanout**k``, so
    the batch count alone determines the active runs. Runs are immutable and never deleted. An
    index folder must always be opened with the same ``buckets`` and ``fanout``.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 2

    def __post_init__(self):
        if self.buckets < 1 or self.fanout < 2:
            raise ValueError(
                "an index needs at least one bucket, and a fanout of at least 2"
            )
        path = f"{self.folder}/layout"
        layout = f"{self.buckets} buckets, fanout {self.fanout}"
        if not (stored := files.read_text(self.spark, path)):
            files.write_text(self.spark, path, layout)
        elif stored != layout:
            raise ValueError(f"The index in {self.folder} has {stored}, not {layout}")

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch from ``hash_lines`` and return ``line_hash`` and ``doc_id`` for new lines.

        Batch ids must be consecutive, starting at 0. Adding the same batch id again is a no-op.
        """
        if not self._is_written(0, batch_id):
            new_hashes = lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            new_hashes = new_hashes.repartition(self.buckets, "line_hash")
            for level, run_id in self.runs_before(batch_id):
                seen_hashes = self._run(level, run_id).select("line_hash").hint("merge")
                new_hashes = new_hashes.join(seen_hashes, "line_hash", "left_anti")
            self._write(0, batch_id, new_hashes)
        return self._run(0, batch_id)

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return ``(level, run_id)`` for the runs that cover all batches before ``batch_id``."""
        runs, level = [], 0
        while batch_id:
            runs += [
                (level, i) for i in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs

    def _run(self, level: int, run_id: int) -> DataFrame:
        """Read a run, first compacting it from the level below if it does not exist yet."""
        if not self._is_written(level, run_id):
            if level == 0:
                raise ValueError(f"Batch {run_id} has not been added to {self.folder}")
            runs = (
                self._run(level - 1, run_id * self.fanout + i)
                for i in range(self.fanout)
            )
            compacted = reduce(DataFrame.union, runs).repartition(
                self.buckets, "line_hash"
            )
            self._write(level, run_id, compacted)
        # Bucketing can only be declared in the catalog. The DataFrame retains it after DROP TABLE.
        table = f"line_run_{uuid4().hex}"
        location = self._path(level, run_id).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet"
            f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        try:
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(self, level: int, run_id: int, df: DataFrame) -> None:
        table = f"line_run_{uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with writing(self.spark):
            path = self._path(level, run_id)
            writer.saveAsTable(
                table, "parquet", "overwrite", path=path, **SUCCESS_MARKER_OPTIONS
            )
        self.spark.sql(f"DROP TABLE {table}")

    def _is_written(self, level: int, run_id: int) -> bool:
        return files.exists(self.spark, f"{self._path(level, run_id)}/{SUCCESS_MARKER}")

    def _path(self, level: int, run_id: int) -> str:
        return files.qualify_path(
            self.spark, f"{self.folder}/level-{level}/run-{run_id}"
        )


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than
    ``min_chars`` code points are always kept. The input is added to a new index in ``batches`` id
    ranges; the batch count does not affect the result. Returns the input row as the struct
    ``doc``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Null or empty text counts as one empty line. The first document keeps all its copies of a line.
    Rows sharing an id count as one document, and null ids sort last. Empty input returns no rows.
    """
    spark, doc_id = docs.sparkSession, col("doc_id")
    quantiles = [batch_id / batches for batch_id in range(batches)]
    bounds = docs.select(doc_id.cast("long")).approxQuantile(
        "doc_id", quantiles, 0.1 / batches
    )
    bounds = sorted(set(map(int, bounds[1:])))
    lower_bounds = F.filter(
        lit(bounds).cast("array<long>"), lambda b: isnull(doc_id) | (doc_id > b)
    )
    lines = hash_lines(docs, min_chars).withColumn("batch", size(lower_bounds))
    lines = store(lines, "lines", partition_by=["batch"])

    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
    index = LineIndex(
        spark, files.create_scratch_folder(spark, "line-index"), num_buckets
    )
    new_hashes = [
        index.add(n, lines.filter(col("batch") == n)) for n in range(len(bounds) + 1)
    ]
    return _drop_seen_lines(docs, lines, reduce(DataFrame.union, new_hashes))


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = 10
) -> DataFrame:
    """Deduplicate the next batch against a persistent index, as in ``dedup_lines``.

    Earlier batches take precedence regardless of document id.
    """
    lines = store(hash_lines(docs, min_chars), "lines")
    return _drop_seen_lines(docs, lines, index.add(batch_id, lines))


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, ``line_no`` and 128-bit ``line_hash`` for each line.

    Lines shorter than ``min_chars`` after trimming are skipped.
    """
    split_docs = docs.select(
        *key_columns(), split(text_or_empty(), "\n").alias("lines")
    )
    lines = split_docs.select(*KEY, posexplode_outer("lines").alias("line_no", "line"))
    trimmed = btrim("line", lit(WHITE_SPACE))
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    normalized = when(octet_length("line") == length("line"), lower(trimmed))
    normalized = normalized.otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    line_hash = unhex(md5(normalized)).alias("line_hash")
    return lines.filter(length(trimmed) >= min_chars).select(*KEY, "line_no", line_hash)


def _drop_seen_lines(
    docs: DataFrame, lines: DataFrame, new_hashes: DataFrame
) -> DataFrame:
    """Drop lines first seen in another document.

    Including ``doc_id`` in the join key reduces skew from very common lines.
    """
    duplicates = join_parent(lines, new_hashes, ["line_hash", "doc_id"], "left_anti")
    dropped = store(
        duplicates.groupBy(*KEY).agg(collect_set("line_no").alias("dropped")), "dropped"
    )
    # Avoid a broadcast: the arrays grow with the corpus and are far larger in memory than on disk.
    split_docs = join_document_results(docs, dropped.hint("merge")).select(
        "doc",
        split(text_or_empty("doc.text"), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return split_docs.select(
        "doc",
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        array_join(transform(kept_indices, lambda n: col("lines")[n]), "\n").alias(
            "kept_text"
        ),
    )
