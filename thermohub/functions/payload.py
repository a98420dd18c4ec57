"""Decoding of device message bodies.

Bodies are UTF-8 JSON objects in several dialects (direct, edge, scored,
status). One ``from_json`` call parses a body into only the fields a job needs,
so Catalyst prunes everything else and the work stays inside generated code.

The JSON reader stops after the first value and ignores what follows. So a body
is read as the first of two members of an array: it has to end where its value
ends, or there are not two. All fields of a body that fails this are null.

Field kinds:

* ``int``: a JSON integer in the 32-bit signed range, else null.
* ``double``: a finite JSON number; the bare token ``NaN`` gives NaN. Strings are
  never converted (Spark's JSON reader would turn the text ``"NaN"`` into NaN; a
  guard undoes that).
* ``string``: a JSON string, unescaped. Read as a variant so that a number or an
  object under the key gives null instead of its JSON text.
* ``present``: true when the key exists, whatever its value (JSON null included).
* ``int_or_absent``: like ``int``, read as a variant, with an extra member
  ``<key>_present`` telling whether the key exists at all.

``malformed`` is true when a non-empty body is not exactly one JSON object in
valid UTF-8 (a leading byte-order mark or text behind the object makes it
invalid) or when a requested field holds a value of
the wrong type or range.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Wire keys of the known payload dialects and the kind each is read as.
KNOWN_FIELDS: dict[str, str] = {
    "messageId": "int",
    "messageCount": "int",
    "deviceId": "string",
    "temperature": "double",
    "humidity": "double",
    "timestamp": "string",
    "prediction": "int",
    "probability": "double",
}

# Keys that tell the dialects apart.
KIND_FIELDS = {"prediction": "present", "messageId": "present", "messageCount": "present", "status": "present"}

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.VariantType(),
    "present": T.VariantType(),
    "int_or_absent": T.VariantType(),
}

_STRICT = {"allowSingleQuotes": "false"}
_NUMBERS = ("int", "double")


def _members(text: Column, fields: Mapping[str, str]) -> Column:
    """The text and an empty object, as an array of two objects; null if the text is no JSON."""
    schema = T.StructType([T.StructField(name, _SPARK_TYPES[kind]) for name, kind in fields.items()])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), _STRICT)
    return F.when(F.is_valid_utf8(text), parsed)


def with_payload(df: DataFrame, text: Column, fields: Mapping[str, str], lenient: Collection[str] = ()) -> DataFrame:
    """Add the fields of ``text`` as a struct ``p``, as ``parse_fields`` gives them.

    The parser runs in a generator, which Spark runs once. A plain column would be parsed again in
    every filter on it, and for every field that the filter names.
    """
    once = df.select("*", F.explode(F.array(_members(text, fields))).alias("_members"))
    return once.select(*df.columns, _fields_of(F.col("_members"), text, fields, lenient).alias("p"))


def parse_fields(text: Column, fields: Mapping[str, str], lenient: Collection[str] = ()) -> Column:
    """Parse ``text`` into a struct of the given fields plus ``malformed``.

    ``fields`` maps a wire key to one of the kinds above. The result struct has
    one member per key and a boolean ``malformed``. A wrong-typed value of a
    key in ``lenient`` (variant-read kinds only) gives null without marking the
    body malformed.
    """
    return _fields_of(_members(text, fields), text, fields, lenient)


def _fields_of(found: Column, text: Column, fields: Mapping[str, str], lenient: Collection[str]) -> Column:
    body = F.when(F.size(found) == 2, F.get(found, F.lit(0)))
    members: list[Column] = []
    wrong_type: list[Column] = []
    for name, kind in fields.items():
        raw = body.getField(name)
        if kind == "string":
            vtype = F.schema_of_variant(raw)
            value = F.when(vtype == F.lit("STRING"), F.variant_get(raw, "$", "string"))
            if name not in lenient:
                wrong_type.append(raw.isNotNull() & ~vtype.isin("STRING", "VOID"))
        elif kind == "double":
            # as branches, not as operands, so that Spark reads the text again only when it has to
            value = F.when(~_special(raw), raw).when(_bare_nan(text, name), raw)
            wrong_type.append(F.when(_special(raw), ~_bare_nan(text, name)).otherwise(F.lit(False)))
        elif kind == "present":
            value = raw.isNotNull()
        elif kind == "int_or_absent":
            value = F.when(F.schema_of_variant(raw) == F.lit("BIGINT"), F.try_variant_get(raw, "$", "int"))
            if name not in lenient:
                wrong_type.append(raw.isNotNull() & (F.schema_of_variant(raw) != F.lit("VOID")) & value.isNull())
            members.append(raw.isNotNull().alias(name + "_present"))
        else:
            value = raw
        members.append(value.alias(name))
    numbers = {name: _SPARK_TYPES[kind] for name, kind in fields.items() if kind in _NUMBERS}
    if numbers:
        missing = _any([body.getField(name).isNull() for name in numbers])
        wrong_type.append(F.when(missing, _has_wrong_type(text, numbers)).otherwise(F.lit(False)))
    nonempty = text.isNotNull() & (F.length(text) > 0)
    malformed = nonempty & _any([body.isNull(), *wrong_type])
    return F.struct(*members, malformed.alias("malformed"))


def _special(value: Column) -> Column:
    """NaN or infinite. Null counts as neither."""
    return F.coalesce(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(False))


def _bare_nan(text: Column, name: str) -> Column:
    """Whether a field holds the token NaN. Read as text, it keeps quotes that a string does not have."""
    return F.from_json(text, f"`{name}` string", _STRICT).getField(name) == F.lit('"NaN"')


def _has_wrong_type(text: Column, fields: Mapping[str, T.DataType]) -> Column:
    """True when a field has a value that is not of its type.

    This takes another parse, so ask only for bodies that lack a field.
    """
    schema = T.StructType([T.StructField(name, kind) for name, kind in fields.items()] + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **_STRICT})
    return parsed.getField(CORRUPT).isNotNull()


def _any(conds: list[Column]) -> Column:
    out = F.coalesce(conds[0], F.lit(False))
    for c in conds[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def reading_fields(extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Temperature and humidity, plus any extra fields a job carries along."""
    out = {"temperature": "double", "humidity": "double"}
    if extra:
        out.update(extra)
    return out


def is_reading(p: Column) -> Column:
    """A usable reading: a JSON object with numeric, non-NaN temperature and humidity.

    ``p`` must come from ``parse_fields`` with at least the reading fields.
    """
    t, h = p.getField("temperature"), p.getField("humidity")
    return t.isNotNull() & h.isNotNull() & ~F.isnan(t) & ~F.isnan(h)


def reject_reason(text: Column, p: Column) -> Column:
    """First applicable reason a body is not a usable reading, else null.

    ``p`` is ``parse_fields(text, reading_fields())``.
    """
    t, h = p.getField("temperature"), p.getField("humidity")
    empty = text.isNull() | (F.length(text) == 0)
    return (
        F.when(empty, F.lit("empty_body"))
        .when(p.getField("malformed"), F.lit("malformed"))
        .when(t.isNull() | h.isNull(), F.lit("missing_field"))
        .when(F.isnan(t) | F.isnan(h), F.lit("not_a_number"))
    )


def payload_kind(text: Column, p: Column) -> Column:
    """Dialect of a body: unreadable, scored, direct, edge, status or other.

    Keys are tested for presence (a JSON null counts as present). ``p`` is
    ``parse_fields(text, KIND_FIELDS)``.
    """
    unreadable = text.isNull() | (F.length(text) == 0) | p.getField("malformed")
    return (
        F.when(unreadable, F.lit("unreadable"))
        .when(p.getField("prediction"), F.lit("scored"))
        .when(p.getField("messageId"), F.lit("direct"))
        .when(p.getField("messageCount"), F.lit("edge"))
        .when(p.getField("status"), F.lit("status"))
        .otherwise(F.lit("other"))
    )
