"""Column expressions for untrusted JSON text.

Payloads are parsed into Spark's VARIANT type, which keeps JSON numbers as
exact decimals (no detour through double) and, with the session setting
``spark.sql.variant.allowDuplicateKeys``, lets the last duplicate key win.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exactly yyyy-MM-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# JSON scalar kinds reported by schema_of_variant that are numbers
# (decimals are reported as DECIMAL(p,s)).
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# White space removed around ids and codes.
WHITE_SPACE = " \t\n\r\f\u000b"


def _numeric_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS) | k.startswith("DECIMAL")


def parse(text: Column) -> Column:
    """Parse JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_object(v: Column, text: Column | None = None) -> Column:
    """True when the parsed document is a JSON object.

    With the source ``text`` given, a document that parsed and whose first
    non-blank character is '{' is an object; this avoids describing the
    whole document's schema."""
    if text is not None:
        return v.isNotNull() & F.coalesce(F.ltrim(text, F.lit(WHITE_SPACE)).startswith("{"), F.lit(False))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The value under a top-level key, as VARIANT (NULL when absent)."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID, ..."""
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return kind(v) == F.lit("STRING")


def is_number(v: Column) -> Column:
    return _numeric_kind(kind(v))


def as_text(v: Column) -> Column:
    """Text of a string or number value; NULL for anything else."""
    k = kind(v)
    return F.when((k == F.lit("STRING")) | _numeric_kind(k), F.try_variant_get(v, "$", "string"))


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def texts(v: Column, keys: list[str]) -> Column:
    """The values under ``keys`` as a struct of texts, read in one pass; NULL when ``v`` is not an object.

    Booleans, lists and objects appear as JSON text; ``scalar`` tells them from strings."""
    return F.try_variant_get(v, "$", "struct<" + ", ".join(f"{k} string" for k in keys) + ">")


def scalar(v: Column, key: str, text: Column) -> Column:
    """``text``, the value under ``key`` as given by ``texts``, if it is a string or a number; else NULL.

    Only a text that reads like another kind of value needs its kind looked up."""
    other = text.isin("true", "false") | text.startswith("{") | text.startswith("[")
    return F.when(~other | is_string(field(v, key)), text)


def decimal_text(text: Column, precision: int, scale: int) -> Column:
    """A decimal number written as text, rounded half away from zero to
    ``scale`` places; NULL when not numeric or out of range."""
    text = strip(text)
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)"))
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def as_decimal(v: Column, precision: int, scale: int) -> Column:
    """A JSON number, or a string holding a decimal number, as ``decimal_text`` gives it."""
    return decimal_text(as_text(v), precision, scale)


def iso_date_text(text: Column) -> Column:
    """A text that is exactly yyyy-MM-dd and a real date, else NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))
