"""Recovery of quarantined payments that were rejected only for formatting errors."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions import payloads
from txguard.functions.checks import FUTURE_TIMESTAMP
from txguard.operators import messages
from txguard.schemas import MESSAGE_SCHEMA, QUARANTINED_MESSAGE_SCHEMA
from txguard.sources.scratch import materialize
from txguard.sources.tables import replace_table
from txguard.sources.topics import FileTopic


def repair(quarantined_df: DataFrame) -> DataFrame:
    """Apply four repairs and decode the messages again, keeping ``old_reason`` and ``old_payload``.

    Objects wrapped in a single-element array or a string are unwrapped. A missing field falls back
    to the last field whose name matches ignoring ASCII case. Quoted plain decimal amounts become
    numbers. Unquoted ten-digit timestamps are parsed as epoch seconds. Values are never trimmed or
    imputed, and messages rejected for a future timestamp stay rejected.
    """
    parsed_fields = payloads.parse_json_fields(
        payloads.unwrap_json(payloads.decode_utf8("old_payload"))
    )
    raw_values = {name: _get_json_field(name) for name in payloads.JSON_FIELD_TYPES}
    fields = {name: payloads.as_text(F.col(name)) for name in raw_values}
    fields |= {
        "amount": _amount(F.col("amount")),
        "timestamp": _normalize_timestamp(F.col("timestamp")),
    }
    payload = payloads.encode(*(value.alias(name) for name, value in fields.items()))
    repaired_df = (
        quarantined_df.withColumnsRenamed(
            {"payload": "old_payload", "reject_reason": "old_reason"}
        )
        .withColumn("members", parsed_fields)
        .withColumns(raw_values)
        .withColumn("payload", F.when(F.isnotnull("members"), payload))
    )
    decoded_df = messages.decode(
        repaired_df.select(*MESSAGE_SCHEMA.names, "old_payload", "old_reason")
    )
    future_timestamp_reason = F.when(
        F.col("old_reason") == FUTURE_TIMESTAMP, FUTURE_TIMESTAMP
    )
    return decoded_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", future_timestamp_reason)
    )


def reprocess_quarantined(quarantined_df: DataFrame, folder: str) -> DataFrame:
    """Publish messages that are valid after ``repair`` to ``<folder>/released``, each only once.

    The remaining messages overwrite ``<folder>/quarantine`` with their original payload and reject
    reason. Returns the repair result for every message.
    """
    spark = quarantined_df.sparkSession
    result_df = materialize(repair(quarantined_df), "repaired")
    is_valid = F.isnull("reject_reason")
    released_topic = FileTopic(f"{folder}/released")
    released_topic.create(spark)
    unpublished_df = result_df.filter(is_valid).join(
        released_topic.read(spark), "message_id", "left_anti"
    )
    if not unpublished_df.isEmpty():
        released_topic.publish(unpublished_df, uuid.uuid4().hex[:12])
    rejected_df = result_df.filter(~is_valid).withColumns(
        {"payload": F.col("old_payload"), "reject_reason": F.col("old_reason")}
    )
    replace_table(rejected_df, folder, "quarantine", QUARANTINED_MESSAGE_SCHEMA)
    return result_df


def _get_json_field(name: str) -> Column:
    """Look up a field, falling back to a case-insensitive match. An explicit null counts as present."""
    exact_matches = F.filter("members", lambda field: field["name"] == name)
    case_insensitive_matches = F.filter(
        "members", lambda field: field["name"].rlike(rf"(?i)\A{name}\z")
    )
    matched_field = F.coalesce(
        F.try_element_at(exact_matches, F.lit(-1)),
        F.try_element_at(case_insensitive_matches, F.lit(-1)),
    )
    return matched_field["value"]


def _amount(value: Column) -> Column:
    text = payloads.as_text(value)
    quoted_amount = F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")
    )
    return F.coalesce(payloads.as_number(value), quoted_amount)


def _normalize_timestamp(value: Column) -> Column:
    text = payloads.as_text(value)
    is_epoch = (payloads.json_type(value) == "number") & text.rlike(r"\A[0-9]{10}\z")
    epoch_offset = F.make_dt_interval(secs=text.try_cast("decimal(10, 0)"))
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_offset
    return F.when(is_epoch, utc_timestamp.cast("string")).otherwise(text)
