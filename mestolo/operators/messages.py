"""Topic messages: de-duplication of re-reads, decoding and validation.

A topic row has Kafka's columns ``key, value, topic, partition, offset,
timestamp``. A message is identified by ``(topic, partition, offset)``; a
consumer that reads an offset twice produces identical rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "partition", "offset"]

# Java regex for a UTF-16 high surrogate escape (\uD800-\uDBFF) with no low
# surrogate escape after it, and for a low surrogate escape (\uDC00-\uDFFF)
# with no high one before it. The leading group keeps an even run of
# backslashes, so an escaped backslash followed by "u" is left alone.
_LONE_HIGH = r"(?<!\\)((?:\\\\)*)\\u[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2})"
_LONE_LOW = r"(?<!\\)((?:\\\\)*)(?<!\\u[dD][89abAB][0-9a-fA-F]{2})\\u[dD][c-fC-F][0-9a-fA-F]{2}"

# Top-level fields of a raw recipe, typed as variants so that a number, a
# null or a nested value can be told apart from a string. Ingredienti is read
# as a map of variants: unlike a variant object, it keeps repeated names, in
# source order.
_RAW_WITH_MAP = ("Link VARIANT, Steps VARIANT, Nome VARIANT, "
                 "Ingredienti MAP<STRING, VARIANT>, time VARIANT")
_RAW_ALL_VARIANT = ("Link VARIANT, Steps VARIANT, Nome VARIANT, Ingredienti VARIANT, "
                    "time VARIANT")
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Rejection reasons, in the order they are checked.
NULL_VALUE = "null value"
NOT_JSON = "not json"
NOT_OBJECT = "not an object"
MISSING_LINK = "missing Link"
MISSING_STEPS = "missing Steps"
MISSING_NOME = "missing Nome"
INGREDIENTI_NOT_OBJECT = "Ingredienti not an object"
NULL_QUANTITY = "null quantity"
BAD_QUANTITY = "bad quantity"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id; re-reads of an offset are identical copies."""
    return messages.dropDuplicates(MESSAGE_ID)


def drop_lone_surrogate_escapes(json_text: Column) -> Column:
    """Remove ``\\uXXXX`` escapes of unpaired UTF-16 surrogates from JSON text.

    Decoding such an escape would give a character UTF-8 cannot hold (Spark
    turns it into ``?``), so it is dropped before parsing, as the harvest does.
    """
    # Few texts have such an escape, and looking for its first letters costs far less than the patterns.
    suspect = F.contains(json_text, F.lit("\\ud")) | F.contains(json_text, F.lit("\\uD"))
    return F.when(suspect, F.regexp_replace(F.regexp_replace(json_text, _LONE_HIGH, "$1"), _LONE_LOW, "$1")).otherwise(json_text)


def _between_marks(json_text: Column, mark: str) -> Column:
    """``[text, mark]`` as the only member of an object.

    Spark's parser stops after the first whole value and ignores what follows,
    and an object takes members that the text smuggles in. Inside an array, text
    that is not exactly one value breaks the syntax, changes the number of
    elements or keeps the parser from reaching the mark.
    """
    return F.concat(F.lit('{"v":['), json_text, F.format_string(f",{mark}]}}", F.xxhash64(json_text)))


def parse_object(json_text: Column, fields: str) -> Column:
    """The text parsed as an object with ``fields`` (DDL); see :func:`parsed` and :func:`value_of`."""
    return F.from_json(_between_marks(json_text, '{"_end":%d}'), f"v ARRAY<STRUCT<{fields}, _end BIGINT>>, _corrupt_record STRING",
                       _PARSE_OPTIONS)


def parsed(result: Column, json_text: Column) -> Column:
    """Whether ``json_text`` is exactly one JSON object whose fields have the types given to ``parse_object``."""
    return F.coalesce(result["_corrupt_record"].isNull() & (F.size(result["v"]) == 2) & value_of(result).isNotNull()
                      & (F.get(result["v"], F.lit(1))["_end"] == F.xxhash64(json_text)), F.lit(False))


def value_of(result: Column) -> Column:
    return F.get(result["v"], F.lit(0))


def is_other_json(json_text: Column) -> Column:
    """Whether the text is one JSON value but no object: an array, also with repeated names inside, or a scalar."""
    arrays = F.from_json(_between_marks(json_text, '["%d"]'), "v ARRAY<ARRAY<STRING>>, _corrupt_record STRING", _PARSE_OPTIONS)
    any_value = F.try_parse_json(_between_marks(json_text, "%d"))
    mark = F.xxhash64(json_text)
    is_array = arrays["_corrupt_record"].isNull() & (F.size(arrays["v"]) == 2) & (F.get(F.get(arrays["v"], F.lit(1)), F.lit(0)) == mark.cast("string"))
    is_value = (F.try_variant_get(any_value, "$.v[1]", "bigint") == mark) & F.try_variant_get(any_value, "$.v[2]", "variant").isNull()
    return F.coalesce(is_array, F.lit(False)) | F.coalesce(is_value, F.lit(False))


def quote_numbers(json_text: Column) -> Column:
    """Valid JSON text with every number as a string, spelled as it was.

    Control characters can't stand in JSON strings, so they mark places:
    escaped backslashes and quotes first, so that a string ends at the next quote.
    """
    escapes = (("\\\\", "\u0002"), ('\\"', "\u0003"))
    for escape, mark in escapes:
        json_text = F.replace(json_text, F.lit(escape), F.lit(mark))
    json_text = F.regexp_replace(json_text, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0001")
    json_text = F.translate(F.replace(json_text, F.lit("\u0001\u0001"), F.lit("")), "\u0001", '"')
    for escape, mark in escapes:
        json_text = F.replace(json_text, F.lit(mark), F.lit(escape))
    return json_text


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column) -> Column:
    return F.coalesce(_vtype(v) == F.lit("STRING"), F.lit(False))


def _as_text(v: Column) -> Column:
    return v.cast("string")


def decode_raw(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode raw recipe values and check them against the recipe contract.

    Adds the columns

    * ``Link``, ``Steps``, ``Nome``: the string fields, null unless strings
      (lone surrogate escapes removed before decoding);
    * ``entries``: the ingredient object's members in source order, repeated
      names included, as ``{name, qty}``; numbers become their JSON text;
    * ``has_ingredients_object``: whether ``Ingredienti`` is a JSON object;
    * ``time_v``: the record's ``time`` field as a variant;
    * ``is_object``: whether the value is a JSON object at all;
    * ``reason``: the first rejection reason that applies, null when valid.

    Everything runs inside the JVM; the second parse only runs for the rare
    values that the first one cannot read.
    """
    raw = F.col(value_col)
    text = raw.cast("string")
    clean = drop_lone_surrogate_escapes(text)
    df = messages.withColumn("_text", clean)
    df = df.withColumn("_p", parse_object(F.col("_text"), _RAW_WITH_MAP))
    df = df.withColumn("_p", F.when(parsed(F.col("_p"), F.col("_text")), value_of(F.col("_p"))))
    p_ok = F.col("_p").isNotNull()
    # Only values the map schema rejects are parsed again, field by field.
    df = df.withColumn("_q", F.when(raw.isNotNull() & ~p_ok,
                                    parse_object(F.col("_text"), _RAW_ALL_VARIANT)))
    df = df.withColumn("_q", F.when(parsed(F.col("_q"), F.col("_text")), value_of(F.col("_q"))))
    q_ok = F.col("_q").isNotNull()
    is_object = p_ok | q_ok
    link_v = F.when(p_ok, F.col("_p.Link")).otherwise(F.col("_q.Link"))
    steps_v = F.when(p_ok, F.col("_p.Steps")).otherwise(F.col("_q.Steps"))
    nome_v = F.when(p_ok, F.col("_p.Nome")).otherwise(F.col("_q.Nome"))
    ingr = F.col("_p.Ingredienti")
    has_obj = p_ok & ingr.isNotNull()
    entries_v = F.when(has_obj, F.map_entries(ingr))
    df = (df
          .withColumn("_is_object", is_object)
          .withColumn("_link_v", link_v).withColumn("_steps_v", steps_v)
          .withColumn("_nome_v", nome_v)
          .withColumn("_entries_v", entries_v)
          .withColumn("_has_obj", F.coalesce(has_obj, F.lit(False))))
    ev = F.col("_entries_v")
    df = df.withColumn("_types", F.transform(ev, lambda e: _vtype(e["value"])))
    types = F.col("_types")
    null_qty = F.array_contains(types, "VOID")
    bad_qty = F.exists(types, lambda t: t.startswith("ARRAY") | t.startswith("OBJECT") | (t == F.lit("BOOLEAN")))
    valid_utf8 = F.is_valid_utf8(text)
    reason = (F.when(raw.isNull(), F.lit(NULL_VALUE))
              .when(~valid_utf8, F.lit(NOT_JSON))
              .when(~F.col("_is_object") & is_other_json(F.col("_text")), F.lit(NOT_OBJECT))
              .when(~F.col("_is_object"), F.lit(NOT_JSON))
              .when(~_is_string(F.col("_link_v")), F.lit(MISSING_LINK))
              .when(~_is_string(F.col("_steps_v")), F.lit(MISSING_STEPS))
              .when(~_is_string(F.col("_nome_v")), F.lit(MISSING_NOME))
              .when(~F.col("_has_obj"), F.lit(INGREDIENTI_NOT_OBJECT))
              .when(null_qty, F.lit(NULL_QUANTITY))
              .when(bad_qty, F.lit(BAD_QUANTITY)))

    def as_string(v: Column) -> Column:
        return F.when(_is_string(v), _as_text(v))

    # A variant forgets how a number was written, so those few objects are read again as text.
    has_number = F.exists(types, lambda t: ~F.coalesce(t.isin("STRING", "VOID"), F.lit(False)))
    members = value_of(parse_object(quote_numbers(F.col("_text")), "Ingredienti MAP<STRING, STRING>"))["Ingredienti"]
    with_numbers = F.zip_with(ev, F.map_values(members), lambda e, as_written: F.struct(
        e["key"].alias("name"),
        F.when(_is_string(e["value"]), _as_text(e["value"])).when(~F.is_variant_null(e["value"]), as_written).alias("qty")))
    entries = F.when(has_number, with_numbers).otherwise(
        F.transform(ev, lambda e: F.struct(e["key"].alias("name"), _as_text(e["value"]).alias("qty"))))
    return (df
            .withColumn("Link", as_string(F.col("_link_v")))
            .withColumn("Steps", as_string(F.col("_steps_v")))
            .withColumn("Nome", as_string(F.col("_nome_v")))
            .withColumn("entries", entries)
            .withColumn("has_ingredients_object", F.col("_has_obj"))
            .withColumn("is_object", F.col("_is_object"))
            .withColumn("time_v", F.when(p_ok, F.col("_p.time")).otherwise(F.col("_q.time")))
            .withColumn("reason", reason)
            .drop("_text", "_p", "_q", "_is_object", "_link_v", "_steps_v", "_nome_v",
                  "_entries_v", "_has_obj", "_types"))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Decode, then keep one row per message id.

    Decoding runs before the de-duplication shuffle, so the shuffle carries
    decoded fields, and filters on the decoded fields stay above it: the
    optimizer cannot push them below the aggregate and re-evaluate the JSON
    parse inside the predicate.
    """
    return distinct_messages(decode_raw(messages))


def validate_raw(messages: DataFrame) -> DataFrame:
    """``partition, offset, valid, reason`` for every distinct raw message."""
    decoded = decoded_messages(messages)
    return decoded.select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason")


def valid_raw(messages: DataFrame) -> DataFrame:
    """Distinct raw messages that pass validation, decoded."""
    return decoded_messages(messages).where(F.col("reason").isNull())


def rejects_by_reason(validated: DataFrame) -> DataFrame:
    """Count rejected messages per reason, with first and last offsets."""
    return (validated.where(~F.col("valid"))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))
