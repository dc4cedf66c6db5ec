"""Typed access to fields of JSON request bodies.

A body is parsed once into a VARIANT (``try_parse_json``; NULL when the text
is not JSON).  Each field is then read as its text (JSON numbers as their
digits, strings unquoted) together with its JSON type, which the validators
need: an integer id differs from a fractional one, a boolean from text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mandiflow.functions.parse import DECIMAL_PATTERN
from mandiflow.functions.text import strip_ws

# A trimmed decimal integer, optionally signed.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A ten-digit mobile number starting 6 to 9, ASCII digits only.
PHONE_PATTERN = r"^[6-9][0-9]{9}$"
# The text shape of a yyyy-M-d date with one- or two-digit month and day.
API_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def is_object(variant: Column) -> Column:
    return F.schema_of_variant(variant).startswith("OBJECT")


def is_empty_object(variant: Column) -> Column:
    return F.schema_of_variant(variant) == F.lit("OBJECT<>")


def field_text(variant: Column, name: str) -> Column:
    """Field value as text; NULL when absent or JSON null."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def field_type(variant: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def is_present(variant: Column, name: str) -> Column:
    """Key exists, value not null, text not blank after trimming (0 and false count)."""
    text = field_text(variant, name)
    return F.coalesce(strip_ws(text) != F.lit(""), F.lit(False))


def missing_fields(variant: Column, fields) -> Column:
    """Ordered list of required fields not present."""
    return F.array_compact(F.array(*[F.when(~is_present(variant, f), F.lit(f)) for f in fields]))


def valid_phone_text(text: Column) -> Column:
    """Trimmed text is exactly ten ASCII digits starting 6 to 9; NULL is invalid."""
    return F.coalesce(strip_ws(text).rlike(PHONE_PATTERN), F.lit(False))


def valid_api_date(text: Column) -> Column:
    """Text naming a real yyyy-M-d date; no white space allowed."""
    return F.coalesce(text.rlike(API_DATE_SHAPE) & F.try_to_date(text, "yyyy-M-d").isNotNull(),
                      F.lit(False))


def valid_id_field(variant: Column, name: str) -> Column:
    """A JSON integer, or text holding a trimmed decimal integer, with value > 0."""
    text = field_text(variant, name)
    typ = field_type(variant, name)
    trimmed = strip_ws(text)
    integer = typ.isin(*_INTEGER_TYPES) | ((typ == "STRING") & trimmed.rlike(INTEGER_TEXT))
    value = trimmed.try_cast("decimal(38,0)")
    return F.coalesce(integer & (value > 0), F.lit(False))


def number_field(variant: Column, name: str) -> Column:
    """Finite number from a JSON number or decimal text; NULL otherwise (booleans too)."""
    text = field_text(variant, name)
    typ = field_type(variant, name)
    trimmed = strip_ws(text)
    numeric = (typ.isin(*_INTEGER_TYPES) | typ.startswith("DECIMAL") | typ.isin("DOUBLE", "FLOAT")
               | ((typ == "STRING") & trimmed.rlike(DECIMAL_PATTERN)))
    value = F.when(numeric, trimmed.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
