"""Queued JSON messages: validation against each topic's feed schema, and decoding.

Validation parses each value once into Spark's VARIANT type (``try_parse_json``) and reads the
JSON kind of every declared field from it (``schema_of_variant``), so it runs as a built-in
expression on the executors. Valid messages decode with ``from_json`` and the declared raw
schema; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from feedhouse import schemas

TOPIC_IDS = {
    "business": "business_id",
    "checkin": "business_id",
    "user": "user_id",
    "tip": "user_id",
    "review": "review_id",
}

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]


def _field_kinds(ddl: str) -> dict[str, str]:
    kinds = {}
    depth, start = 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = ddl[start:i].strip().split(None, 1)
            kinds[name] = typ.split("<")[0]
            start = i + 1
    return kinds


def _kind_table() -> dict[str, str]:
    """``topic:field`` to the JSON kind its declared type needs."""
    out = {}
    for topic in TOPIC_IDS:
        for name, typ in _field_kinds(schemas.RAW_FEEDS[topic]).items():
            out[f"{topic}:{name}"] = typ if typ in ("string", "bigint", "double") else "object"
    return out


def _fits(expected: Column, t: Column) -> Column:
    """Whether a JSON value whose ``schema_of_variant`` is ``t`` fits the expected kind.

    Unknown fields (no expected kind) and JSON null always fit. Whole numbers are integers or
    decimals of scale 0, of any size.
    """
    whole = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")
    number = whole | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (expected.isNull() | (t == "VOID")
            | ((expected == "string") & (t == "STRING"))
            | ((expected == "bigint") & whole)
            | ((expected == "double") & number)
            | ((expected == "object") & t.startswith("OBJECT")))


def top_level_fields(value: Column) -> Column:
    """The fields of a text that is one complete JSON object, as a map of VARIANTs; null for any other text.

    The parser ignores what follows a complete value. Inside a list before the text's own hash, which no text can
    contain, text after the object breaks the list or moves that item.
    """
    digest = F.sha2(value, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == digest) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "map<string,variant>"))


def validate_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct message id with ``valid`` and the first failing ``reason``:
    ``empty``, ``malformed`` (not one complete JSON object), ``missing_id`` or ``bad_type``.
    The raw ``value`` is kept for quarantine, and so are the columns ``keep``.

    The value is parsed into a VARIANT and viewed as a map of its top-level fields; one
    higher-order expression checks every field's JSON kind against the topic's schema.
    """
    kinds = F.create_map(*[F.lit(x) for kv in _kind_table().items() for x in kv])
    ids = F.create_map(*[F.lit(x) for kv in TOPIC_IDS.items() for x in kv])
    distinct = messages.dropDuplicates(MESSAGE_ID)
    parsed = distinct.withColumn("_fields", top_level_fields(F.col("value")))
    id_value = F.element_at("_fields", F.element_at(ids, F.col("topic")))
    id_missing = id_value.isNull() | (F.schema_of_variant(id_value) == "VOID")
    wrong_kind = F.exists(F.map_entries("_fields"), lambda e: ~_fits(
        F.element_at(kinds, F.concat(F.col("topic"), F.lit(":"), e.key)),
        F.schema_of_variant(e.value)))
    reason = (F.when(F.trim(F.regexp_replace("value", r"\s", " ")) == "", "empty")
              .when(F.col("_fields").isNull() | ~F.col("topic").isin(*TOPIC_IDS), "malformed")
              .when(id_missing, "missing_id")
              .when(wrong_kind, "bad_type"))
    return parsed.select(*MESSAGE_ID, reason.isNull().alias("valid"), reason.alias("reason"),
                         "value", *keep)


def field_inventory(messages: DataFrame) -> DataFrame:
    """One row per (topic, field, kind of value) that the messages really carry, with how often and since when.

    Distinct messages that are one JSON object count, each once for a field and kind; other validation faults
    don't matter. Only top-level fields are listed. ``in_schema`` tells whether the topic's feed declares the field.
    """
    declared = F.array(*[F.lit(f"{topic}:{name}") for topic, ddl in schemas.RAW_FEEDS.items() for name in schemas.names(ddl)])
    t = F.schema_of_variant("variant")
    kind = (F.when(t == "VOID", "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array").otherwise("number"))
    fields = (messages.where(F.col("topic").isin(*TOPIC_IDS)).dropDuplicates(MESSAGE_ID)
              .select("topic", "landed_at", F.explode(top_level_fields(F.col("value"))).alias("field", "variant"))
              .select("topic", "field", kind.alias("kind"), F.col("landed_at").cast("timestamp").alias("landed_at")))
    return fields.groupBy("topic", "field", "kind").agg(
        F.count("*").alias("messages"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"),
    ).withColumn("in_schema", F.array_contains(declared, F.concat_ws(":", "topic", "field")))


def decode_messages(validated: DataFrame, topic: str, keep: Sequence[str] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Valid messages of one topic decoded with the topic's declared raw schema, after the columns ``keep``.

    Whole numbers may be written as ``5.0``; one too large for its column is null.
    """
    declared = schemas.struct_of(schemas.RAW_FEEDS[topic])
    schema = StructType([StructField(f.name, DecimalType(38, 0)) if f.dataType == LongType() else f
                         for f in declared])
    rows = validated.where(F.col("valid") & (F.col("topic") == topic))
    decoded = rows.select(*keep, F.from_json("value", schema).alias("r"))
    fields = [F.col(f"r.{f.name}").try_cast(f.dataType).alias(f.name) if f.dataType == LongType()
              else F.col(f"r.{f.name}") for f in declared]
    return decoded.select(*keep, *fields)


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("valid"))
