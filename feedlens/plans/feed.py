"""Jobs over the raw live feed: parsing, ingestion, archive, trends and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.jsonio import TIMESTAMP_FORMAT
from feedlens.operators import cleaning, feed as feed_ops
from feedlens.operators.ranking import top_k
from feedlens.operators.words import token_counts
from feedlens.sources.streams import table_stream
from feedlens.sources.tables import read_table
from feedlens.streaming.feed import FeedIngest, accepted_stream, read_accepted
from feedlens.streaming.results import StreamRun, run_closed_windows, run_complete, run_upsert
from feedlens.streaming.runner import run_to_completion
from feedlens.streaming.sinks import archive_by_hour
from feedlens.streaming.store import KeyedTable


def feed_created_at_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation times of the feed parsed as UTC, null for any other layout."""
    return feed_ops.created_at_parse(read_table(spark, tables_dir, "feed_envelopes"))


_RAW_SQL = """
SELECT seq, arrived_at, body,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
FROM feed_envelopes
"""


_PARSED_SQL = f"""
SELECT seq, raw,
       CASE WHEN regexp_full_match(raw, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
            THEN TRY_CAST(strptime(raw, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) END AS created_at
FROM (SELECT seq, CASE WHEN json_type(j, '$.data') = 'OBJECT'
                       THEN json_extract_string(j, '$.data.created_at') END AS raw FROM ({_RAW_SQL}) r) x
"""


FEED_CREATED_AT_PARSE_SQL = f"""
SELECT seq, raw, timezone('UTC', created_at) AS created_at, epoch_ms(created_at) AS created_ms
FROM ({_PARSED_SQL}) p
"""


# Files of stored envelopes that one micro-batch takes.
FILES_PER_BATCH = 100


def run_ingest(spark: SparkSession, tables_dir: str, run: StreamRun | None = None,
               lang: str = "en", limit: int = -1,
               max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamRun:
    """Ingest the stored envelope records as a stream into a fresh run folder; the
    accepted posts land in ``<folder>/accepted`` and bad bodies in ``<folder>/quarantine``.
    The files of a table come in any order, so a limit holds only once all have been read."""
    run = run or StreamRun(spark, "feed_ingest")
    envelopes = table_stream(spark, tables_dir, "feed_envelopes",
                             max_files_per_trigger=max_files_per_trigger)
    intake = FeedIngest(spark, f"{run.folder}/accepted", f"{run.folder}/quarantine", lang, limit,
                        in_order=False)
    intake.run(envelopes, run.checkpoint)
    return run


def feed_ingest(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Accepted English live posts that refer to no other post, one per id."""
    run = run_ingest(spark, tables_dir, lang=lang)
    return read_accepted(spark, f"{run.folder}/accepted")


_ACCEPTED_SQL = f"""
WITH r AS ({_RAW_SQL}),
d AS (SELECT seq, j, json_extract_string(j, '$.data.id') AS id,
             json_extract_string(j, '$.data.created_at') AS raw,
             json_extract_string(j, '$.data.text') AS text,
             json_extract_string(j, '$.data.lang') AS lang,
             json_exists(j, '$.data.referenced_tweets') AS referenced,
             CASE WHEN json_type(j, '$.includes.users') = 'ARRAY' THEN json_extract(j, '$.includes.users[0]') END AS u
      FROM r WHERE json_type(j, '$.data') = 'OBJECT'),
p AS (SELECT *, CASE WHEN regexp_full_match(raw, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
                     THEN TRY_CAST(strptime(raw, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) END AS ts FROM d),
a AS (SELECT * FROM p WHERE id IS NOT NULL AND ts IS NOT NULL AND lang = 'en' AND NOT referenced)
SELECT id, seq, timezone('UTC', ts) AS created_at, epoch_ms(ts) AS created_ms, text, lang,
       json_extract_string(u, '$.id') AS user_id, json_extract_string(u, '$.username') AS screen_name,
       TRY_CAST(json_extract(u, '$.public_metrics.followers_count') AS BIGINT) AS followers_count,
       TRY_CAST(json_extract(u, '$.public_metrics.following_count') AS BIGINT) AS following_count
FROM a QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""


FEED_INGEST_SQL = _ACCEPTED_SQL


def limit_accepted_feed(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` accepted posts by seq; -1 means all."""
    run = run_ingest(spark, tables_dir, limit=limit)
    return read_accepted(spark, f"{run.folder}/accepted", limit).select(
        "id", "seq", "created_at", "text", "screen_name").orderBy("seq")


LIMIT_ACCEPTED_FEED_SQL = f"""
SELECT id, seq, created_at, text, screen_name FROM ({_ACCEPTED_SQL}) a ORDER BY seq LIMIT 20
"""


ARCHIVE_SCHEMA = "id string, seq bigint, created_at timestamp, created_ms bigint, text string, " \
                 "lang string, user_id string, screen_name string, followers_count bigint, " \
                 "following_count bigint, year string, month string, day string, hour string"


def archive_posts(spark: SparkSession, accepted: str, archive: str, checkpoint: str,
                  records_per_file: int | None = None) -> None:
    """Stream the accepted table into the hourly JSON archive."""
    run_to_completion(archive_by_hour(accepted_stream(spark, accepted), archive, checkpoint,
                                      records_per_file))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive read back; folder values stay zero-padded strings."""
    return spark.read.schema(ARCHIVE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT).json(archive)


def hourly_feed_archive(spark: SparkSession, tables_dir: str,
                        records_per_file: int | None = None) -> DataFrame:
    """Accepted posts archived as JSON lines by creation hour, read back."""
    run = run_ingest(spark, tables_dir)
    archive = f"{run.folder}/archive"
    archive_posts(spark, f"{run.folder}/accepted", archive, f"{run.folder}/archive_checkpoint",
                  records_per_file)
    return read_archive(spark, archive).select("id", "text", "screen_name", "created_at",
                                               "year", "month", "day", "hour")


HOURLY_FEED_ARCHIVE_SQL = f"""
SELECT id, text, screen_name, created_at, strftime(created_at AT TIME ZONE 'UTC', '%y') AS year,
       strftime(created_at AT TIME ZONE 'UTC', '%m') AS month, strftime(created_at AT TIME ZONE 'UTC', '%d') AS day,
       strftime(created_at AT TIME ZONE 'UTC', '%H') AS hour
FROM ({_ACCEPTED_SQL}) a
"""


def _rank_tokens(k: int):
    def rank(batch: DataFrame) -> DataFrame:
        return top_k(batch, [("count", "desc"), ("token", "asc")], k).select(
            F.col("rank").cast("int"), "token", "count")
    return rank


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Running top-k trend tokens over all accepted posts, re-ranked every batch."""
    run = run_ingest(spark, tables_dir)
    counts = token_counts(accepted_stream(spark, f"{run.folder}/accepted"))
    return run_complete(spark, counts, "trending_words", transform=_rank_tokens(k)).orderBy("rank")


_TOKENS_SQL = f"""
SELECT id, unnest(regexp_split_to_array(text, '[ \\n,.]')) AS piece FROM ({_ACCEPTED_SQL}) a
"""


TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT upper(replace(piece, 'ß', 'ss')) AS token, count(*) AS count FROM ({_TOKENS_SQL}) t
           WHERE piece <> '' AND piece <> 'https://t' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY count DESC, token))::INTEGER AS rank, token, count
FROM c ORDER BY count DESC, token LIMIT 10
"""


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, or an empty one when nothing was ever written there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def feed_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One replayable source (the accepted table) feeding two sinks, each with its own
    checkpoint: the hourly archive and the trending-words analysis. Reports what
    each sink received."""
    run = run_ingest(spark, tables_dir)
    return deliver_posts(spark, run)


def _trend_totals(spark: SparkSession, run: StreamRun) -> KeyedTable:
    """Token totals of the analysis sink: each batch stores its own counts, which readers add up."""
    return KeyedTable(spark, f"{run.folder}/analysis_totals", StructType.fromDDL("token string, count bigint"), "token", added=True)


def analysed_trends(spark: SparkSession, run: StreamRun, k: int = 10) -> DataFrame:
    """The top ``k`` tokens of all posts that the analysis sink of :func:`deliver_posts` received."""
    return _rank_tokens(k)(_trend_totals(spark, run).read())


def deliver_posts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Deliver what an intake accepted since the last call to the archive and to the analysis,
    which adds each batch to its stored token totals."""
    from feedlens.streaming.runner import fan_out
    accepted = f"{run.folder}/accepted"
    archive, receipts = f"{run.folder}/archive", f"{run.folder}/analysis_receipts"

    def analyse(batch: DataFrame, batch_id: int) -> None:
        batch.select("id").write.mode("overwrite").parquet(f"{receipts}/batch_id={batch_id}")
        _trend_totals(spark, run).write(token_counts(batch), batch_id)

    sinks = {
        "archive": lambda stream, ck: archive_by_hour(stream, archive, ck),
        "analysis": lambda stream, ck: stream.writeStream.option("checkpointLocation", ck)
        .foreachBatch(analyse),
    }
    started = fan_out(lambda: accepted_stream(spark, accepted), sinks,
                      f"{run.folder}/sink_checkpoints", available_now=True)
    for query in started.values():
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"sink failed: {query.exception()}")
    ids = read_accepted(spark, accepted).select("id")
    received = {"archive": read_archive(spark, archive).select("id"),
                "analysis": _read_or_empty(spark, receipts, "id string")}

    def report(sink: str) -> DataFrame:
        got = received[sink].distinct()
        missing = ids.join(got, "id", "left_anti").select(F.count(F.lit(1))).scalar()
        return got.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(sink).alias("sink"), "records", missing.alias("missing"))

    return report("archive").unionByName(report("analysis"))


FEED_FAN_OUT_SQL = f"""
SELECT 'archive' AS sink, count(*) AS records, 0::BIGINT AS missing FROM ({_ACCEPTED_SQL}) a
UNION ALL
SELECT 'analysis', count(*), 0::BIGINT FROM ({_ACCEPTED_SQL}) b
"""


def _labelled_stream(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    """The accepted posts with their labels as a stream. They are labelled and stored first, so
    the lexicon and the stop words may be of any size, which takes joins that streams lack."""
    posts = read_accepted(spark, f"{run.folder}/accepted").select("id", "created_at", "text")
    labelled = cleaning.label_sentiment(posts, read_table(spark, tables_dir, "lexicon"),
                                        read_table(spark, tables_dir, "stop_words"), key="id")
    labelled = labelled.select("id", "created_at", "label")
    labelled.write.parquet(f"{run.folder}/labelled")
    return spark.readStream.schema(labelled.schema).parquet(f"{run.folder}/labelled")


def _window_rows(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "label", "count")


def sentiment_windows(spark: SparkSession, tables_dir: str, size: str = "90 seconds",
                      slide: str = "5 seconds") -> DataFrame:
    """Label counts per sliding event-time window; every window is kept."""
    run = run_ingest(spark, tables_dir)
    labelled = _labelled_stream(spark, tables_dir, run)
    counts = labelled.groupBy(F.window("created_at", size, slide).alias("w"), "label").count()
    stored = run_upsert(spark, _window_rows(counts), "sentiment_windows", ["window_start", "window_end", "label"])
    return stored.orderBy(F.col("window_start"), F.col("count").desc(), F.col("label"))


def watermarked_sentiment_windows(spark: SparkSession, tables_dir: str, size: str = "90 seconds",
                                  slide: str = "5 seconds", delay: str = "60 seconds") -> DataFrame:
    """Label counts per window with bounded state: the watermark closes windows and
    releases their state; posts later than the watermark are dropped. Each window is
    stored once, when it has closed; those still open at the end of input follow then."""
    run = run_ingest(spark, tables_dir)
    labelled = _labelled_stream(spark, tables_dir, run).withWatermark("created_at", delay)
    counts = labelled.groupBy(F.window("created_at", size, slide).alias("w"), "label").count()
    stored = _window_rows(run_closed_windows(spark, counts, "watermarked_sentiment_windows"))
    return stored.orderBy(F.col("window_start"), F.col("count").desc(), F.col("label"))


def _labels_sql() -> str:
    from feedlens.plans.text import labels_sql
    return labels_sql(_ACCEPTED_SQL, "id")


def feed_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall label counts and shares of the accepted posts."""
    run = run_ingest(spark, tables_dir)
    posts = read_accepted(spark, f"{run.folder}/accepted").select("id", "text")
    labelled = cleaning.label_sentiment(posts, read_table(spark, tables_dir, "lexicon"),
                                        read_table(spark, tables_dir, "stop_words"), key="id")
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = labelled.select(F.count(F.lit(1))).scalar()
    return counts.select("label", "count", (F.col("count") / total).alias("share")) \
        .orderBy(F.col("count").desc(), F.col("label"))



def _sentiment_sql() -> tuple[str, str]:
    labels = _labels_sql()
    windows = f"""
WITH l AS ({labels}), a AS ({_ACCEPTED_SQL}),
x AS (SELECT a.created_at, l.label,
             time_bucket(INTERVAL 5 SECOND, a.created_at) - INTERVAL 5 SECOND * k AS window_start
      FROM l JOIN a USING (id), range(18) AS o(k))
SELECT window_start, window_start + INTERVAL 90 SECOND AS window_end, label, count(*) AS count
FROM x GROUP BY 1, 2, 3 ORDER BY window_start, count DESC, label
"""
    totals = f"""
WITH l AS ({labels}), c AS (SELECT label, count(*) AS count FROM l GROUP BY label)
SELECT label, count, count::DOUBLE / (SELECT count(*) FROM l) AS share FROM c ORDER BY count DESC, label
"""
    return windows, totals


SENTIMENT_WINDOWS_SQL, FEED_SENTIMENT_TOTALS_SQL = _sentiment_sql()


def feed_quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why feed records were quarantined, per reason, most common first."""
    envelopes = read_table(spark, tables_dir, "feed_envelopes")
    return feed_ops.quarantine_reasons(feed_ops.decode_envelopes(envelopes))


FEED_QUARANTINE_REASONS_SQL = f"""
WITH r AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS j FROM feed_envelopes),
d AS (SELECT seq, j, json_type(j) AS kind,
             CASE WHEN json_type(j) = 'OBJECT' THEN json_type(j, '$.data') END AS data_kind FROM r),
e AS (SELECT seq, j, kind, data_kind,
             CASE WHEN data_kind = 'OBJECT' THEN json_extract_string(j, '$.data.id') END AS id,
             CASE WHEN data_kind = 'OBJECT' THEN json_extract_string(j, '$.data.created_at') END AS raw FROM d),
b AS (SELECT seq, CASE WHEN j IS NULL THEN 'not_json' WHEN kind <> 'OBJECT' THEN 'not_object'
                       WHEN data_kind IS DISTINCT FROM 'OBJECT' THEN 'no_data' WHEN id IS NULL THEN 'no_id'
                       ELSE 'bad_created_at' END AS reason
      FROM e WHERE j IS NULL OR kind <> 'OBJECT' OR data_kind IS DISTINCT FROM 'OBJECT' OR id IS NULL
         OR raw IS NULL
         OR NOT regexp_full_match(raw, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
         OR TRY_CAST(strptime(raw, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) IS NULL)
SELECT reason, count(*) AS records, min(seq) AS first_seq FROM b GROUP BY reason ORDER BY records DESC, reason
"""
