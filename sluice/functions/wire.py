"""The wire form of records: camelCase JSON with epoch-millisecond times and -1 for an
absent optional long; and its strict decoding.

Decoding parses each payload once into a VARIANT and checks every field's JSON type
exactly (an integer where a long belongs, a number for a price, a string or null for
text), so a quoted number or a fractional id is rejected rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.evaluation import with_evaluated
from sluice.schemas import MINUS_ONE_IS_NULL, WIRE


def wire_object(record: str, null_long: int | None = -1, within: str | None = None) -> Column:
    """The wire fields of a table-form record (``orders``, ``users`` or ``items``) whose
    columns are in scope, or in the struct ``within``.  NULL longs and times become
    ``null_long``."""
    fields = []
    for column, field, kind in WIRE[record]:
        c = F.col(f"{within}.{column}" if within else column)
        if kind == "time":
            c = F.unix_millis(c)
        if kind in ("long", "time") and null_long is not None:
            c = F.coalesce(c, F.lit(null_long).cast("long"))
        fields.append(c.alias(field))
    return F.struct(*fields)


def to_payload(wire: Column) -> Column:
    """JSON text of a struct, with its NULLs as JSON null."""
    return F.to_json(wire, {"ignoreNullFields": "false"})


def encode(record: str, null_long: int | None = -1) -> Column:
    """JSON text of a table-form record; see ``wire_object``."""
    return to_payload(wire_object(record, null_long))


_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_SQL_TYPE = {"long": "bigint", "time": "bigint", "double": "double", "text": "string"}


# Records whose price may be JSON null, so that a NULL catalogue price survives the
# round trip through the wire form.
_NULL_PRICE = ("items",)


def _kind_ok(record: str, kind: str, vtype: Column) -> Column:
    if kind in ("long", "time"):
        return vtype.isin(*_INTEGER_TYPES)
    if kind == "double":
        null = ("VOID",) if record in _NULL_PRICE else ()
        return vtype.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT", *null) | vtype.startswith("DECIMAL")
    return vtype.isin("STRING", "VOID")


def _single_value(payload: Column) -> Column:
    """The payload's JSON value, or NULL if there is text behind it.  The parser ignores
    such text, so the payload is parsed in an array, in front of a number that it would
    have to contain to pass: its own hash."""
    mark = F.xxhash64(payload)
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(wrapped, "$[1]", "bigint") == mark) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def decode_frame(df: DataFrame, record: str, payload: str = "payload") -> DataFrame:
    """``df`` plus the typed columns of the wire ``payload`` and ``reason``, why it
    does not decode (NULL if it does).  -1 in an optional long reads as NULL; times
    become UTC timestamps.

    The payload is parsed once into a VARIANT and cast once to a struct of one VARIANT
    per field; each field's JSON type is then checked exactly, so a quoted number or a
    fractional id is rejected rather than coerced.  The values themselves are left to the
    columns that are read, so that looking only for rejects computes none.
    """
    spec = WIRE[record]
    shape = "struct<" + ", ".join(f"{field}: variant" for _, field, _ in spec) + ">"
    parsed = with_evaluated(df, {"__wire_v": _single_value(F.col(payload))})
    fields = with_evaluated(parsed, {"__wire_o": F.try_variant_get("__wire_v", "$", shape)})
    values = {}
    for column, field, kind in spec:
        value = F.try_variant_get(F.col(f"__wire_o.{field}"), "$", _SQL_TYPE[kind])
        if field in MINUS_ONE_IS_NULL:
            value = F.when(value != -1, value)
        values[column] = F.timestamp_millis(value) if kind == "time" else value
    typed = with_evaluated(fields, {f"__wire_t_{field}": F.schema_of_variant(F.col(f"__wire_o.{field}")) for _, field, _ in spec})
    errors = []
    for column, field, kind in spec:
        node = F.col(f"__wire_o.{field}")
        errors.append(
            F.when(node.isNull(), F.lit(f"missing field {field}"))
            .when(~_kind_ok(record, kind, F.col(f"__wire_t_{field}")), F.lit(f"wrong type for {field}"))
        )
    p = F.col(payload)
    reason = (
        F.when(p.isNull() | (F.trim(p) == ""), F.lit("empty payload"))
        .when(F.col("__wire_v").isNull(), F.lit("not valid JSON"))
        .when(F.col("__wire_o").isNull(), F.lit("not a JSON object"))
        .otherwise(F.coalesce(*errors))
    )
    return typed.select(*df.columns, *(value.alias(column) for column, value in values.items()), reason.alias("reason"))
