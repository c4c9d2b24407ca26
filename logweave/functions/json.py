"""JSON codecs for record values, all built-in Spark expressions.

Values in the logs are UTF-8 JSON objects.  A value counts as decodable only
when it is one complete JSON object; cut-off text, plain text and JSON that is
not an object are not.  Typed decoding ignores unknown fields and gives null for
absent, null or mistyped ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire shapes of the two record kinds carried by the logs.
READING_SCHEMA = "id string, sensorId string, value double, timestamp long"
QUOTE_SCHEMA = "id long, symbol string, name string, price double, timestamp long"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nothing_follows(text: Column) -> Column:
    """Whether a text that begins with a JSON object ends with it.

    Spark's JSON functions stop reading behind the first object.  A text whose
    only closing brace is its last character, like a flat record, needs no second
    look.  Others are read as the only element of an array and as the only field
    of an object; whatever follows the object breaks one of the two.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(F.instr(text, "}") == F.length(text), F.lit(True)).otherwise(F.coalesce(element & field, F.lit(False)))


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one complete JSON object, false otherwise (never null)."""
    t = _c(text)
    return F.when(F.json_object_keys(t).isNull(), F.lit(False)).otherwise(_nothing_follows(t))


def _only_text(value: Column, text: Column, field: str) -> Column:
    """``value`` unless the field holds a number, boolean, array or object, which Spark returns as its JSON text."""
    suspicious = value.rlike(r"^(-?\d+(\.\d+)?([eE][+-]?\d+)?|true|false|[\[{].*)$")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
    return F.when(~suspicious | (kind == "STRING"), value)


def with_parsed(df: DataFrame, text: Column | str, schema: str, out: str) -> DataFrame:
    """Add struct ``out``: the typed fields of ``text`` plus ``_ok``, whether it is one
    complete JSON object.

    The value is parsed once, in its own projection.  Only values the typed parse
    flags as corrupt (cut off, not JSON, or holding a mistyped field) are checked a
    second time, to tell a malformed text from an object with a mistyped field.
    """
    t = _c(text)
    raw = "_raw_" + out
    parse = F.from_json(t, f"{schema}, _corrupt string",
                        {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false"})
    # The parse is produced by a one-element generator: the optimizer cannot push
    # later filters on the decoded fields below it, so it never copies the parse
    # into each filter predicate and every value is parsed exactly once.
    parsed = df.select("*", F.inline(F.array(F.struct(parse.alias(raw), t.alias("_text_" + out)))))
    r, tc = F.col(raw), F.col("_text_" + out)
    ok = (F.when(tc.isNull(), F.lit(False))
           .when(r["_corrupt"].isNull(), r.isNotNull() & _nothing_follows(tc))
           .otherwise(is_json_object(tc)))
    named = [f.split() for f in schema.split(", ")]
    fields = [(_only_text(r[name], tc, name) if kind == "string" else r[name]).alias(name) for name, kind in named]
    # The tests of the fields come from a generator as well, so they too run once, however often a field is named.
    checked = F.explode(F.array(F.struct(*fields, ok.alias("_ok")))).alias(out)
    return parsed.select("*", checked).drop(raw, "_text_" + out)


# Everything up to a number outside strings, and that number.
_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
# A code point that Unicode keeps out of texts; it marks numbers that are read as strings.
_MARK = "\uFDD0"


def decode_json_map(text: Column | str) -> Column:
    """Schemaless decode: field name -> value as text; bad input gives an empty map.

    Numbers are kept as written, also inside nested objects and arrays.
    """
    t = _c(text)
    empty = F.create_map().cast("map<string,string>")
    # The parser rewrites numbers but not strings, so numbers pass it as marked strings.
    marked = F.from_json(F.regexp_replace(t, _NUMBER, f'$1"{_MARK}$2"'), "map<string,string>")
    fields = F.transform_values(marked, lambda _, v: F.regexp_replace(v, f'"?{_MARK}([^"]*+)"?', "$1"))
    return F.when(is_json_object(t), F.coalesce(fields, empty)).otherwise(empty)


def encode_json(*cols: Column | str) -> Column:
    """JSON text of a struct of ``cols``, writing null fields as JSON null."""
    return F.to_json(F.struct(*[_c(c) for c in cols]), {"ignoreNullFields": "false"})


# Envelope the file connector wraps around a bare string value when schemas are on.
STRING_ENVELOPE_SCHEMA = {"type": "string", "optional": False}


def wrap_envelope(text: Column | str) -> Column:
    """``{"schema": {"type": "string", "optional": false}, "payload": text}``."""
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), _c(text).alias("payload")),
                     {"ignoreNullFields": "false"})


def unwrap_envelope(envelope: Column | str) -> Column:
    """The payload text of an envelope made by :func:`wrap_envelope`."""
    return F.from_json(_c(envelope),
                       "schema struct<type string, optional boolean>, payload string")["payload"]
