"""Decoding the topics' payloads into typed rows, with a reason for every reject.

These are Column/DataFrame transforms shared by the batch reports and the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textcurrent import schemas
from textcurrent.functions import payloads as P
from textcurrent.operators.linear_model import LinearModel
from textcurrent.functions import text
from textcurrent.sources.tables import read_table

RAW, TAGGED, SCORED, PEOPLE, PAIRS = ("raw_posts", "tagged_posts", "scored_posts",
                                      "people_feed", "pair_feed")
# Emotion classes a scored record may carry.
MIN_CLASS, MAX_CLASS = 0, 27
LANDED, QUARANTINE = "landed", "quarantine"


def _staged(messages: DataFrame, allow_literal=False, prefix: str | None = None) -> DataFrame:
    """Add ``_text`` (payload as UTF-8 or NULL), ``_body`` (after the required prefix) and
    ``_obj`` (the parsed object) as columns, so each is computed once per message."""
    staged = messages.withColumn("_text", P.utf8_text(F.col("value")))
    if prefix is not None:
        staged = staged.withColumn(
            "_has_prefix", F.coalesce(F.col("_text").startswith(prefix), F.lit(False)))
        staged = staged.withColumn("_body", F.substring("_text", len(prefix) + 1, 2_147_483_647))
    else:
        staged = staged.withColumn("_has_prefix", F.lit(True)).withColumn("_body", F.col("_text"))
    return P.computed_once(staged, _obj=P.parse_object(F.col("_body"), allow_literal))


def decode_scored(messages: DataFrame) -> DataFrame:
    """Scored messages with message, sentiment and a reason ('ok' for rows that land).

    The payload is JSON or a Python dict literal; it lands when message is a string and
    sentiment an integer in 0..27.
    """
    obj = F.col("_obj")
    staged = (_staged(messages, allow_literal=True)
              .withColumn("message", P.field_value(obj, "message", "string"))
              .withColumn("sentiment", P.field_value(obj, "sentiment", "int32"))
              .withColumn("_msg_t", P.field_type(obj, "message"))
              .withColumn("_sen_t", P.field_type(obj, "sentiment")))
    value = F.col("value")
    reason = (F.when(value.isNull(), P.NULL_PAYLOAD)
              .when(F.length(value) == 0, P.EMPTY_PAYLOAD)
              .when(F.col("_text").isNull(), P.INVALID_UTF8)
              .when(obj.isNull(), P.NOT_OBJECT)
              .when(F.col("_msg_t").isNull() | F.col("_sen_t").isNull(), "missing_key")
              .when(F.col("message").isNull() | F.col("sentiment").isNull(), P.WRONG_TYPE)
              .when(~F.col("sentiment").between(MIN_CLASS, MAX_CLASS), "out_of_range")
              .otherwise(P.OK))
    key = [c for c in ("key",) if c in messages.columns]
    return staged.select("partition", "offset", "timestamp", *key, "value", "message", "sentiment",
                         reason.alias("reason"))


def landed_scored(messages: DataFrame) -> DataFrame:
    """The scored messages that land: (partition, offset, timestamp, message, sentiment)."""
    return (decode_scored(messages).where(F.col("reason") == P.OK)
            .select("partition", "offset", "timestamp", "message", "sentiment"))


def with_reason(messages: DataFrame, fields, prefix: str | None = None,
                allow_literal: bool = False) -> DataFrame:
    """Add ``reason``: the first way a payload fails ``fields`` ('ok' if none)."""
    staged = _staged(messages, allow_literal, prefix)
    return staged.withColumn("reason", _reason_of_staged(fields)).drop(
        "_text", "_body", "_has_prefix", "_obj")


def _reason_of_staged(fields) -> Column:
    obj = F.col("_obj")
    fits = None
    for name, kind in fields:
        f = P.field_fits(obj, name, kind)
        fits = f if fits is None else fits & f
    value = F.col("value")
    return (F.when(value.isNull(), P.NULL_PAYLOAD)
            .when(F.length(value) == 0, P.EMPTY_PAYLOAD)
            .when(F.col("_text").isNull(), P.INVALID_UTF8)
            .when(~F.col("_has_prefix"), P.MISSING_PREFIX)
            .when(obj.isNull(), P.NOT_OBJECT)
            .when(~P.has_known_key(obj, fields), P.NO_KNOWN_KEYS)
            .when(~fits, P.WRONG_TYPE)
            .otherwise(P.OK))


def decode_people(messages: DataFrame) -> DataFrame:
    """Person rows: name, age (32-bit) and whether the payload was flagged."""
    obj = F.col("_obj")
    staged = _staged(messages).withColumn("reason", _reason_of_staged(schemas.PERSON_RECORD))
    flagged = ~F.col("reason").isin(P.OK, P.NO_KNOWN_KEYS)
    return staged.select("partition", "offset",
                         P.field_value(obj, "name", "string").alias("name"),
                         P.field_value(obj, "age", "int32").alias("age"),
                         flagged.alias("flagged"), "value", "reason")


def decode_pairs(messages: DataFrame) -> DataFrame:
    obj = F.col("_obj")
    return _staged(messages).select("partition", "offset",
                           P.field_value(obj, "field1", "string").alias("field1"),
                           P.field_value(obj, "field2", "string").alias("field2"))


def decode_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer ``k`` of every event's JSON properties, and whether they fail the schema.

    A missing ``k`` is no failure; a wrong type, a value beyond 32 bits or text that is not a
    JSON object is one.
    """
    events = read_table(spark, data_dir, "events").select(
        "event_id", F.col("props").cast("binary").alias("value"))
    staged = _staged(events).withColumn("reason", _reason_of_staged(schemas.EVENT_PROPS))
    return staged.select("event_id", P.field_value(F.col("_obj"), "k", "int32").alias("k"),
                         (~F.col("reason").isin(P.OK, P.NO_KNOWN_KEYS)).alias("flagged"))


# Schema of each topic's records and whether a prefix or the dict-literal form applies.
TOPIC_RULES = {
    RAW: (schemas.RAW_RECORD, None, False),
    TAGGED: (schemas.RAW_RECORD, schemas.TAG_PREFIX, False),
    SCORED: (schemas.SCORED_RECORD, None, True),
    PEOPLE: (schemas.PERSON_RECORD, None, False),
    PAIRS: (schemas.PAIR_RECORD, None, False),
}


def typed_name(field: str, kind: str) -> str:
    """A record field's name among those of all topics, where one name may have two types."""
    return f"{field}_{kind}"


def _record(topic: Column) -> Column:
    """The fields of all topics' records; those of other topics are null."""
    fields = {}
    for name, (rules, _, _) in TOPIC_RULES.items():
        for field, kind in rules:
            fields.setdefault((field, kind), []).append(name)
    return F.struct(*(F.when(topic.isin(names), P.field_value(F.col("_obj"), field, kind))
                      .alias(typed_name(field, kind)) for (field, kind), names in fields.items()))


def quarantine_split(messages: DataFrame) -> DataFrame:
    """Every message with its reason, its route (landed if ok, or quarantine) and its ``record``
    of typed fields.

    The prefix rule applies to the tagged topic and the dict-literal form to the scored
    topic; each topic's record schema decides the key and type checks.
    """
    topic = F.col("topic")
    text = P.utf8_text(F.col("value"))
    staged = messages.withColumn("_text", text)
    prefix = schemas.TAG_PREFIX
    staged = (staged
              .withColumn("_has_prefix", F.when(topic == TAGGED, F.coalesce(
                  F.col("_text").startswith(prefix), F.lit(False))).otherwise(F.lit(True)))
              .withColumn("_body", F.when(topic == TAGGED, F.substring(
                  "_text", len(prefix) + 1, 2_147_483_647)).otherwise(F.col("_text"))))
    strict = F.try_parse_json(F.col("_body"))
    literal = F.when(topic == SCORED, F.try_parse_json(P.literal_to_json(F.col("_body"))))
    staged = P.computed_once(staged, _v=F.coalesce(strict, literal)).withColumn(
        "_obj", F.when(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.col("_v")))
    reason = None
    for name, (fields, _, _) in TOPIC_RULES.items():
        r = _reason_of_staged(fields)
        reason = F.when(topic == name, r) if reason is None else reason.when(topic == name, r)
    reason = reason.otherwise(F.lit("unknown_topic"))
    return (staged.withColumn("reason", reason).withColumn("record", _record(topic))
            .withColumn("route", F.when(F.col("reason") == P.OK, LANDED).otherwise(QUARANTINE))
            .drop("_text", "_has_prefix", "_body", "_v", "_obj"))


def lineage(landed: DataFrame) -> DataFrame:
    """Trace landed scored messages to the raw record inside their tagged text."""
    msg = F.col("message")
    tagged = F.coalesce(msg.startswith(schemas.TAG_PREFIX), F.lit(False))
    staged = P.computed_once(landed, _obj=P.parse_object(
        F.substring(msg, len(schemas.TAG_PREFIX) + 1, 2_147_483_647)))
    obj = F.col("_obj")
    traced = tagged & obj.isNotNull()
    return staged.select(
        "partition", "offset", "sentiment",
        F.when(traced, P.field_value(obj, "sentiment", "string")).alias("source_label"),
        F.when(traced, P.field_value(obj, "tweet", "string")).alias("tweet"),
        traced.alias("traced"))


def classify_messages(batch: DataFrame, model: LinearModel, text_col: str = "message",
                      keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Batch scoring of a text column (one row per key) with the linear model."""
    scored = model.score_frame(batch, list(keys), text.word_tokens(text_col), [text_col])
    return scored.withColumn("sentiment", model.argmax(F.col("scores"))).drop("scores")
