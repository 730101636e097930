"""Field rules for JSON request bodies of the web service.

A body is parsed once per row into a VARIANT and each field's raw value and JSON type
are projected once (`with_body_fields`); the rules below then read those columns.
Keeping the projections separate stops Catalyst from re-evaluating the parse for
every rule that mentions a field.

A field counts as *absent* when it is missing, JSON null, false, numeric zero or the
empty string, matching the service's truthiness test; present values are kept as
text without trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
PREFIX = "_body"


def with_body_fields(df: DataFrame, keys, body: str = "body") -> DataFrame:
    """Add an is-object flag and each key's raw value and type.

    The VARIANT parser stops after the first value, while a strict parser rejects
    trailing content such as a second object. So a body is parsed as the first element
    of an array whose second one is the body's own digest: only a body that is exactly
    one JSON value leaves the digest in second place.
    """
    seal, v = F.col(f"{PREFIX}_seal"), F.col(f"{PREFIX}_v")
    df = df.withColumn(f"{PREFIX}_seal", F.md5(F.col(body)))
    df = df.withColumn(f"{PREFIX}_v", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), seal, F.lit('"]'))))
    df = df.select(
        "*",
        F.coalesce(
            F.regexp_like(F.col(body), F.lit(r"^[ \t\n\r]*\{")) & (F.try_variant_get(v, "$[1]", "string") == seal),
            F.lit(False),
        ).alias(f"{PREFIX}_obj"),
        *[F.try_variant_get(v, f"$[0].{k}", "variant").alias(f"{PREFIX}_{k}") for k in keys],
    )
    return df.select(
        "*",
        *[F.schema_of_variant(F.col(f"{PREFIX}_{k}")).alias(f"{PREFIX}_{k}_t") for k in keys],
        *[F.try_variant_get(F.col(f"{PREFIX}_{k}"), "$", "string").alias(f"{PREFIX}_{k}_s") for k in keys],
    )


def is_object() -> Column:
    """True when the body is valid JSON whose top-level value is an object."""
    return F.col(f"{PREFIX}_obj")


def _raw(key: str) -> Column:
    return F.col(f"{PREFIX}_{key}")


def field_type(key: str) -> Column:
    return F.col(f"{PREFIX}_{key}_t")


def _scalar_text(key: str) -> Column:
    """A scalar field as text (NULL for objects, arrays and JSON null)."""
    return F.col(f"{PREFIX}_{key}_s")


def field_absent(key: str) -> Column:
    """Missing, null, false, 0 or "" (never NULL itself)."""
    raw, t, text = _raw(key), field_type(key), _scalar_text(key)
    numeric = t.isin(*_NUMERIC) | t.startswith("DECIMAL")
    return F.coalesce(
        raw.isNull()
        | (t == "VOID")
        | ((t == "BOOLEAN") & (text == "false"))
        | (numeric & (text.cast("double") == 0))
        | ((t == "STRING") & (text == "")),
        F.lit(True),
    )


def _as_text(key: str) -> Column:
    t = field_type(key)
    return (
        F.when(t.startswith("OBJECT") | t.startswith("ARRAY"), F.to_json(_raw(key)))
        .otherwise(_scalar_text(key))
    )


def field_text(key: str) -> Column:
    """A present field as text: strings as is, numbers and true as their JSON text,
    objects and arrays as JSON; NULL when absent."""
    return F.when(~field_absent(key), _as_text(key))


def field_as_sent(key: str) -> Column:
    """A JSON string unchanged, "" included; any other value as in `field_text`."""
    return F.coalesce(field_string_exact(key), field_text(key))


def field_string(key: str) -> Column:
    """The field as stored text: NULL only when missing or null ("" and 0 are kept)."""
    t = field_type(key)
    return F.when(_raw(key).isNotNull() & (t != "VOID"), _as_text(key))


def field_string_exact(key: str) -> Column:
    """The field only when it is a JSON string, else NULL."""
    return F.when(field_type(key) == "STRING", _scalar_text(key))


def services_array() -> Column:
    """services as array<string>: an array keeps its elements (null elements as NULL,
    [] as empty array); a present scalar gives a one-element array; absent gives NULL."""
    t = field_type("services")
    return (
        F.when(t.startswith("ARRAY"), F.try_variant_get(_raw("services"), "$", "array<string>"))
        .when(~field_absent("services"), F.array(field_text("services")))
    )


def services_joined() -> Column:
    """services as stored on an order: array elements joined by ', ' (a null element
    as ''), another present value as its text, '' when absent."""
    t = field_type("services")
    return (
        F.when(t.startswith("ARRAY"), F.array_join(F.try_variant_get(_raw("services"), "$", "array<string>"), ", ", ""))
        .when(~field_absent("services"), field_text("services"))
        .otherwise(F.lit(""))
    )
