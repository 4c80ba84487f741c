"""The broker feed: classify records, accept documents, quarantine the rest.

A record is accepted when its value is UTF-8 JSON for an object whose member ``text``
is a non-empty string. Its document id is the key read as a decimal integer, or the
record's position ``partition * 2**40 + offset`` when there is no usable key, so the
id is stable under replay. Everything here is built-in column expressions, so the
classification runs inside whole-stage codegen, map-side, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.partitioning import by_key
from textgraph.functions.scan import offset_block, running_aggregate
from textgraph.sources.replies import is_whole_object

POSITION_SHIFT = 1 << 40

# Members a log shipper adds around the message; they are not part of the document.
ENVELOPE_FIELDS = ("@version", "@timestamp")


def record_position(partition: str = "partition", offset: str = "offset") -> Column:
    """``partition * 2**40 + offset``: a long naming one broker record."""
    return F.col(partition).cast("long") * F.lit(POSITION_SHIFT) + F.col(offset)


def key_as_doc_id(key: str = "key") -> Column:
    """The record key read as an ASCII decimal integer, else null."""
    text = F.col(key).cast("string")
    return F.when(text.rlike(r"^[0-9]{1,19}\z"), F.expr(f"try_cast(cast({key} as string) as bigint)"))


def classify_records(records: DataFrame) -> DataFrame:
    """One row per input row: ``partition, offset, ts, doc_id, text, reason``.

    ``reason`` is null for an accepted record, else the first that applies of
    ``no_value``, ``bad_encoding``, ``bad_json`` and ``no_text``. Only ``text`` is decoded
    from the message, so envelope members never reach the output.
    """
    raw = F.col("value").cast("string")
    message = F.from_json(raw, "text variant")
    is_object = is_whole_object(raw)
    member = message["text"]
    is_text = F.schema_of_variant(member) == F.lit("STRING")
    text = F.variant_get(member, "$", "string")
    reason = (F.when(F.col("value").isNull(), F.lit("no_value"))
              .when(~F.is_valid_utf8(raw), F.lit("bad_encoding"))
              .when(~is_object, F.lit("bad_json"))
              .when(~F.coalesce(is_text & (text != F.lit("")), F.lit(False)), F.lit("no_text")))
    if not records.isStreaming:
        records = by_key(records, "partition", "offset")
    staged = records.select(
        "partition", "offset", F.col("timestamp").alias("ts"), "key", "value",
        text.alias("decoded"), reason.alias("reason"))
    accepted = F.col("reason").isNull()
    return staged.select(
        "partition", "offset", "ts",
        F.when(accepted, F.coalesce(key_as_doc_id(), record_position())).alias("doc_id"),
        F.when(accepted, F.col("decoded")).alias("text"),
        "reason")


def feed_documents(classified: DataFrame) -> DataFrame:
    """One row per document id: the accepted record with the smallest (partition, offset).

    Replayed copies of a record and republished documents collapse here. The aggregate
    combines map-side first, so a document republished very often still reaches the
    shuffle once per map task.
    """
    best = F.min(F.struct("partition", "offset", "ts", "text")).alias("best")
    return (classified.where(F.col("reason").isNull())
            .groupBy("doc_id").agg(best)
            .select("doc_id", "best.ts", "best.text", "best.partition", "best.offset"))


def feed_rejects(classified: DataFrame) -> DataFrame:
    """One row per distinct rejected record: ``partition, offset, ts, reason``."""
    return (classified.where(F.col("reason").isNotNull())
            .select("partition", "offset", "ts", "reason")
            .dropDuplicates(["partition", "offset"]))


def late_records(records: DataFrame, delay_us: int = 3_600_000_000) -> DataFrame:
    """Records whose timestamp is more than ``delay_us`` behind the greatest timestamp of
    earlier offsets in the same partition: ``partition, offset, ts, lateness_us``.

    The running maximum is a blocked prefix scan over offset ranges, so a broker
    partition holding billions of records is still spread over many tasks.
    """
    distinct = records.select("partition", "offset", F.col("timestamp").alias("ts")) \
        .dropDuplicates(["partition", "offset"])
    scanned = running_aggregate(
        distinct, "ts", "max", order_by=["offset"], block=offset_block("offset"),
        partition_by=["partition"], out="prior_max", inclusive=False)
    lateness = F.unix_micros("prior_max") - F.unix_micros("ts")
    return (scanned.where(lateness > F.lit(delay_us))
            .select("partition", "offset", "ts", lateness.alias("lateness_us")))


def drop_envelope_fields(df: DataFrame, fields=ENVELOPE_FIELDS) -> DataFrame:
    """Remove shipper envelope columns when a source exposes them as columns."""
    return df.drop(*[f for f in fields if f in df.columns])


# Reference SQL (DuckDB, tables as views under their names) for the reject list and the
# late-record report, used by the tests to check the DataFrame versions.
FEED_REJECTS_SQL = """
WITH records AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS ts, value
  FROM feed_records),
decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS raw FROM records),
classified AS (
  SELECT "partition", "offset", ts,
    CASE WHEN value IS NULL THEN 'no_value'
         WHEN raw IS NULL THEN 'bad_encoding'
         WHEN NOT coalesce(json_valid(raw), false) OR json_type(raw::JSON) <> 'OBJECT' THEN 'bad_json'
         WHEN coalesce(json_type(raw::JSON, '$.text'), 'NULL') <> 'VARCHAR'
              OR json_extract_string(raw::JSON, '$.text') = '' THEN 'no_text'
    END AS reason
  FROM decoded)
SELECT "partition", "offset", ts, reason FROM classified WHERE reason IS NOT NULL
"""

LATE_FEED_RECORDS_SQL = """
WITH records AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts FROM feed_records),
scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM records)
SELECT "partition", "offset", ts, epoch_us(prior_max) - epoch_us(ts) AS lateness_us
FROM scanned WHERE epoch_us(prior_max) - epoch_us(ts) > 3600000000
"""
