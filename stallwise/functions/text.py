"""Text helpers: exact id parsing and audit-document fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parts of an audit document the jobs read: the first object's fields.
AUDIT_DOC_SCHEMA = "ARRAY<STRUCT<fields: STRUCT<status: STRING, integration_slugs: STRING>>>"


def exact_long(text: Column) -> Column:
    """The id written in ``text`` after trimming white space, when it is exactly
    the decimal digits of a long (``'12345.0'``, ``'TBD'`` or ``'012'`` give NULL)."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    n = F.expr("try_cast(NULL AS BIGINT)")
    parsed = F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint")).otherwise(n)
    return F.when(parsed.cast("string") == t, parsed).otherwise(n)


def audit_fields(doc: Column) -> Column:
    """``fields`` of the first element of a JSON-array document; NULL when the
    document is NULL, not valid JSON, or not an array of objects."""
    parsed = F.from_json(doc, AUDIT_DOC_SCHEMA, {"mode": "PERMISSIVE"})
    is_array = F.ltrim(doc).startswith("[")
    return F.when(is_array, F.try_element_at(parsed, F.lit(1)).getField("fields"))
