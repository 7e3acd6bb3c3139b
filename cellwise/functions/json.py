"""Typed access to loosely typed JSON messages through Spark's VARIANT type.

A VARIANT keeps the JSON type of every field, so one parse per message tells apart a missing
key (SQL NULL), an explicit ``null`` (a variant null), a string and a number. That is what
message decoding needs: defaults apply only to missing keys, and a quoted number is accepted
where a number is expected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json(messages: DataFrame) -> DataFrame:
    """Add ``_text``, the UTF-8 text of ``value``, and ``_j``, its VARIANT.

    ``_j`` is NULL unless the text is one JSON value and nothing else. The parser ignores what stands
    after a value, so the text is parsed as the first item of a list that ends with the text's length.
    """
    listed = F.concat(F.lit("["), "_text", F.lit(","), F.length("_text"), F.lit("]"))
    whole = F.try_variant_get("_list", "$[1]", "int") == F.length("_text")
    return (messages.withColumn("_text", utf8_text(F.col("value"))).withColumn("_list", F.try_parse_json(listed))
            .withColumn("_j", F.when(whole, F.try_variant_get("_list", "$[0]", "variant"))).drop("_list"))


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL when NULL or not valid UTF-8."""
    as_text = binary.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def json_type(variant: Column) -> Column:
    """Spark name of a variant value's JSON type: STRING, BIGINT, DECIMAL(..), OBJECT<..>, VOID...

    It describes the whole value, so use it on single fields, not on large messages."""
    return F.schema_of_variant(variant)


def is_object_text(text: Column, variant: Column) -> Column:
    """True when ``variant`` (parsed from ``text``) is a JSON object: valid JSON that opens with
    '{' and ends with '}'. Cheap for large messages, unlike typing the whole value."""
    whole = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*\z")
    return F.coalesce(variant.isNotNull() & whole, F.lit(False))


def integer_text(variant: Column) -> Column:
    """Text of a JSON integer or string; NULL for any other value, such as 12.0."""
    return F.when(json_type(variant).isin("BIGINT", "STRING"), scalar_text(variant))


def scalar_text(variant: Column) -> Column:
    """Text of a variant scalar (a string as is, a number as written); NULL for JSON null."""
    return F.try_variant_get(variant, "$", "string")


def field_of(variant_col_name: str, path: str) -> Column:
    """The variant at a JSON path of a named variant column; SQL NULL when the path is absent
    and a variant null when the key holds JSON null."""
    return F.try_variant_get(F.col(variant_col_name), path, "variant")
