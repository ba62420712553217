"""Checks of prediction-request bodies, as column expressions.

A body is valid when it is a JSON object holding ``hour``, ``day_of_week``
and ``month``, each a JSON number or a string holding a decimal number
(white space around it allowed).  Other fields, key order and layout do not
matter, and there are no range checks.  The JSON is parsed once per row by
``from_json`` with every field read as text, so numbers and numeric strings
are treated alike and the check stays in the JVM.  The parser ignores whatever follows
a lone object, so the body is parsed as the only element of an array and again as the
only field of an object: no text after it can close both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenflow.functions.parsing import NUMBER, strip_space

REQUEST_FEATURES = ["hour", "day_of_week", "month"]


def parse_body(body: Column, fields: list[str] = REQUEST_FEATURES) -> Column:
    """The body as a struct of the named fields, each as JSON text; null if not an object."""
    schema = ", ".join(f"`{f}`: string" for f in fields)
    options = {
        "mode": "PERMISSIVE",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "allowUnquotedFieldNames": "false",
    }
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    parsed = F.from_json(wrapped, f"array<struct<{schema}>>", options)
    held = F.from_json(F.concat(F.lit('{"held":'), body, F.lit("}")), "held struct<hour: string>", options)
    return F.when((F.size(parsed) == 1) & held["held"].isNotNull(), F.get(parsed, F.lit(0)))


def numeric_field(parsed: Column, name: str) -> Column:
    """The field as a double when it holds a decimal number, else null."""
    text = strip_space(parsed.getField(name))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def body_error(body: Column, parsed: Column, fields: list[str] = REQUEST_FEATURES) -> Column:
    """Text naming the first problem of a body, or null when it is valid."""
    trimmed = strip_space(body)
    error = (
        F.when(body.isNull(), F.lit("body is null"))
        .when(trimmed == "", F.lit("body is empty"))
        .when(~trimmed.startswith("{") | parsed.isNull(), F.lit("body is not a JSON object"))
    )
    all_null = F.lit(True)
    for f in fields:
        all_null = all_null & parsed.getField(f).isNull()
    error = error.when(all_null & ~trimmed.endswith("}"), F.lit("body is not valid JSON"))
    for f in fields:
        raw = parsed.getField(f)
        error = error.when(raw.isNull(), F.lit(f"{f} is missing or null")).when(
            numeric_field(parsed, f).isNull(), F.concat(F.lit(f"{f} is not a number: "), raw)
        )
    return error
