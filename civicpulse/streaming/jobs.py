"""Streaming jobs over folders where new files keep arriving."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.operators import ingest as I
from civicpulse.operators.scoring import LexiconScorer, score_stored_posts
from civicpulse.session import reuse
from civicpulse.sinks.store import VersionedStore
from civicpulse.sources.lines import number_lines, qualified, raw_lines
from civicpulse.sources.posts import POSTS_SCHEMA, SCORING_FIELDS, schema_of


#: Finished versions of the running totals that stay readable while newer ones are written.
KEPT_VERSIONS = 3
#: Bytes of crawl files that one micro-batch takes up, however many files hold them.
BATCH_BYTES = 256 << 20


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def batch_folder(table: str, batch_id: int) -> str:
    """A fresh folder for one attempt at one micro-batch.

    A replayed batch writes a new attempt instead of replacing the old one;
    all finished attempts of a batch hold the same rows, and readers use one.
    """
    return f"{table.rstrip('/')}/batch={batch_id:09d}/attempt={uuid.uuid4().hex}"


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows written by a micro-batch job into ``table``, one attempt per batch.

    Only committed attempts have visible files, so a failed attempt adds
    nothing; of several committed attempts the smallest name is used.
    """
    rows = spark.read.parquet(f"{table.rstrip('/')}/batch=*/attempt=*")
    chosen: dict[str, str] = {}
    for batch, attempt in sorted({tuple(file.split("/")[-3:-1]) for file in rows.inputFiles()}):
        chosen.setdefault(batch, attempt)
    return spark.read.schema(rows.schema).parquet(*[f"{table.rstrip('/')}/{batch}/{attempt}" for batch, attempt in chosen.items()])


def posts_stream(spark: SparkSession, source: str, fmt: str = "parquet", fields=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    schema = POSTS_SCHEMA if fields is None else schema_of(fields)
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def start_scoring(spark: SparkSession, source: str, output: str, checkpoint: str, scorer: LexiconScorer,
                  fmt: str = "parquet", available_now: bool = True, interval: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score posts as their files arrive and append them to a Parquet table.

    The file sink records each committed micro-batch, so every post is
    written exactly once across stops and restarts.  Word tables too large for
    the plan need joins and aggregates that a stream can't run: then each
    micro-batch is scored like a table and written to its own folder.  Read
    the result with :func:`read_scored`.
    """
    stream = posts_stream(spark, source, fmt, SCORING_FIELDS, max_files_per_trigger)
    if not scorer.inline:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            score_stored_posts(batch, scorer).write.parquet(batch_folder(output, batch_id))

        return _trigger(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), available_now, interval).start()
    scored = score_stored_posts(stream, scorer)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_scored(spark: SparkSession, output: str, scorer: LexiconScorer) -> DataFrame:
    """The posts that :func:`start_scoring` has scored so far with ``scorer``."""
    return spark.read.parquet(output) if scorer.inline else read_batches(spark, output)


def add_to_totals(totals: VersionedStore, scored: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch's scores to the sums per party and day; return the batch's own sums.

    The totals are one small table, bounded by the calendar, whose versions
    name the last batch they hold.  A batch that is replayed after a restart is
    therefore recognised and not added twice.
    """
    sums = reuse(scored.groupBy("party", "date").agg(F.sum("sentiment").alias("total"), F.count(F.lit(1)).alias("n_posts")))
    before = totals.read()
    last = None if before is None else before.agg(F.max("batch_id")).first()[0]
    if last is None:
        totals.write(sums.withColumn("batch_id", F.lit(batch_id).cast("long")))
    elif last < batch_id:
        both = before.drop("batch_id").unionByName(sums)
        merged = both.groupBy("party", "date").agg(F.sum("total").alias("total"), F.sum("n_posts").alias("n_posts"))
        totals.write(merged.withColumn("batch_id", F.lit(batch_id).cast("long")))
    return sums


def start_daily_means(spark: SparkSession, source: str, store: str, checkpoint: str, scorer: LexiconScorer,
                      fmt: str = "parquet", available_now: bool = True, interval: str | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(party, date) sums and counts up to date as posts arrive.

    No watermark: a post weeks late still updates its own day.  Each
    micro-batch is summed up on its own and added to one table of totals in
    ``store``, so the work per batch doesn't grow with the number of batches.
    A store belongs to one checkpoint.  :func:`read_daily_means` reads it.
    """
    stream = posts_stream(spark, source, fmt, SCORING_FIELDS, max_files_per_trigger)
    totals = VersionedStore(spark, store, keep=KEPT_VERSIONS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(totals, score_stored_posts(batch, scorer), batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_trend(spark: SparkSession, source: str, store: str, reports: str, checkpoint: str,
                scorer: LexiconScorer, fmt: str = "parquet", available_now: bool = True,
                interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the tuned trend of every party current as posts arrive.

    Each micro-batch updates the daily sums as :func:`start_daily_means`
    does, then refits only the parties whose days changed in that batch,
    from their rows of the totals, and upserts them into the report store
    (a new version keyed by party); :func:`read_trend` gives the newest.
    """
    from civicpulse.plans.reputation import group_trends, report_columns

    stream = posts_stream(spark, source, fmt, SCORING_FIELDS, max_files_per_trigger)
    totals, versions = (VersionedStore(spark, path, keep=KEPT_VERSIONS) for path in (store, reports))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = add_to_totals(totals, score_stored_posts(batch, scorer), batch_id).select("party").distinct()
        daily = read_daily_means(spark, store).join(changed, "party", "left_semi")
        versions.upsert(report_columns(group_trends(daily)), ["party"])

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_trend(spark: SparkSession, reports: str) -> DataFrame:
    """The newest trend report written by :func:`start_trend`."""
    return VersionedStore(spark, reports).read()


def read_daily_means(spark: SparkSession, store: str) -> DataFrame:
    """The current daily means, from the newest totals."""
    return VersionedStore(spark, store).read().select("party", "date", (F.col("total") / F.col("n_posts")).alias("sentiment"), "n_posts")


def start_line_ingest(spark: SparkSession, source: str, accepted: str, quarantine: str, checkpoint: str,
                      glob: str = "*.jsonl", available_now: bool = True, interval: str | None = None,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> StreamingQuery:
    """Ingest crawl files as they arrive into the posts and quarantine tables.

    A micro-batch takes up files of about ``max_bytes_per_trigger`` in all, so
    the number of batches grows with the data and not with the number of
    files; ``max_files_per_trigger`` limits their number instead.  A file is
    read whole within one micro-batch, so line numbers are rebuilt per batch.  Each batch writes its own folder in both tables, and readers
    use one attempt per batch, so no line appears twice after a restart.
    """
    raw = raw_lines(spark, source, glob, stream=True, max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    root = qualified(spark, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept as typed posts: each line is read and parsed once, for its number and for both tables.
        lines = I.typed(batch).persist()
        try:
            good, bad = I.split(number_lines(lines, root))
            good.write.parquet(batch_folder(accepted, batch_id))
            bad.write.parquet(batch_folder(quarantine, batch_id))
        finally:
            lines.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
