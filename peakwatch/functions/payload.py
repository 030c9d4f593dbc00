"""Column expressions that check and decode server-list payloads.

A payload is valid when it is one JSON object whose member ``response`` is an
object holding an array ``servers``, and every element is an object with a
JSON string ``name`` and a JSON integer ``players`` (no fraction or exponent,
within 64 bits). Other members are ignored.

Only the fields that the jobs read are taken from a payload, which settles the
valid ones. The others are parsed whole into a VARIANT, which keeps JSON types,
so a string ``"5"`` or a fraction ``7.5`` can be told apart from the integer 5,
and the first failing check gives the reason. Lists come out as
:data:`SERVER_LIST_TYPE`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fields of one listed server that the jobs read.
SERVER_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("players", T.LongType()),
])
SERVER_LIST_TYPE = T.ArrayType(SERVER_TYPE)

# Reject reasons, in the order they are tested.
REASON_MISSING = "missing"
REASON_NOT_JSON = "not_json"
REASON_NO_SERVERS = "no_servers"
REASON_BAD_SERVER = "bad_server"

# Follows the payload while it is parsed, to prove that it is complete.
END_MARKER = "end-of-payload"

# Whether a repeated key takes its last value, as in most JSON readers, or breaks the object.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# The fields as read from the text. Read as a string, a name 5 would look like "5", so its type is kept.
# Only strict JSON counts. What does not fit leaves the whole text in ``broken``.
TYPED_SCHEMA = ("payload struct<response: struct<servers: array<struct<name: variant, players: bigint>>>>, "
                "end string, broken string")
TYPED_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken",
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON white space: space, tab, CR and LF.
JSON_SPACE = " \t\r\n"


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _element_ok(e: Column) -> Column:
    # A '$.name' path resolves only inside an object, so a STRING here also
    # proves the element is an object.
    name_t = _variant_type(F.variant_get(e, "$.name", "variant"))
    players_t = _variant_type(F.variant_get(e, "$.players", "variant"))
    return (name_t == F.lit("STRING")) & (players_t == F.lit("BIGINT"))


def _typed_ok(e: Column) -> Column:
    return e["players"].isNotNull() & (_variant_type(e["name"]) == F.lit("STRING"))


def with_payload_checks(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason`` (NULL when valid) and ``servers``.

    ``servers`` is the list as :data:`SERVER_LIST_TYPE` for a valid payload and
    NULL otherwise. Only payloads in which the typed reading finds a fault are
    parsed a second time. Parsed values are columns of their own, which later
    expressions share. A repeated key takes its last value in every session.
    """
    # Spark has this as a session setting only, and reads it when the query is planned.
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    # Parsers ignore what follows the first value, so the payload is parsed as the
    # first part of an object or list that must go on with a marker.
    wrapped = F.concat(F.lit('{"payload":'), F.col(payload), F.lit(f',"end":"{END_MARKER}"}}'))
    typed = df.withColumn("_typed", F.from_json(wrapped, TYPED_SCHEMA, TYPED_OPTIONS))
    typed_list = F.col("_typed.payload.response.servers")
    settled = F.coalesce(F.col("_typed.broken").isNull() & (F.col("_typed.end") == END_MARKER)
                         & F.forall(typed_list, _typed_ok), F.lit(False))
    closed = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit(f',"{END_MARKER}"]')))
    parsed = (typed.withColumn("_settled", settled)
                   .withColumn("_closed", F.when(~F.col("_settled"), closed))
                   .withColumn("_v", F.try_variant_get("_closed", "$[0]", "variant"))
                   .withColumn("_trimmed", F.when(~F.col("_settled"), F.btrim(F.col(payload), F.lit(JSON_SPACE)))))
    v = F.col("_v")
    trimmed = F.col("_trimmed")
    is_missing = F.col(payload).isNull() | (F.length(trimmed) == 0)
    is_object = F.coalesce(_variant_type(v).startswith("OBJECT") & trimmed.startswith("{")
                           & (F.try_variant_get("_closed", "$[1]", "string") == END_MARKER), F.lit(False))
    listed = parsed.withColumn("_raw_list", F.try_variant_get(v, "$.response.servers", "array<variant>"))
    raw_list = F.col("_raw_list")
    all_ok = F.coalesce(F.forall(raw_list, _element_ok), F.lit(False))
    reason = (F.when(F.col("_settled"), F.lit(None))
              .when(is_missing, F.lit(REASON_MISSING))
              .when(~is_object, F.lit(REASON_NOT_JSON))
              .when(raw_list.isNull(), F.lit(REASON_NO_SERVERS))
              .when(~all_ok, F.lit(REASON_BAD_SERVER)))
    checked = listed.withColumn("reason", reason)
    servers = (F.when(F.col("_settled"), typed_list.cast(SERVER_LIST_TYPE))
               .when(F.col("reason").isNull(),
                     F.variant_get(v, "$.response.servers", SERVER_LIST_TYPE.simpleString())))
    return (checked.withColumn("servers", servers)
                   .drop("_typed", "_settled", "_closed", "_v", "_trimmed", "_raw_list"))
