"""Strict JSON access on Spark's VARIANT type.

A feed line is valid only when it is exactly one JSON object with nothing
but white space after it, and every mandatory field has the right JSON type.
Spark's JSON parsers are lenient in two ways that matter here:

* ``try_parse_json`` stops after the first value and ignores trailing text.
  Wrapping the line as ``[<line>\\n,"<digest of the line>"]`` and requiring
  exactly two elements with the digest second catches trailing text, a second
  object or cut-off input, in one parse. No line can hold its own digest.
* Typed extraction (``try_variant_get``) casts: ``"38"`` and ``true`` both
  read as numbers.  Type checks therefore look at ``schema_of_variant``.

Duplicate keys keep their last value when
``spark.sql.variant.allowDuplicateKeys`` is on; ``enable_duplicate_keys``
sets it for the session.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Variant scalar type names that are JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let repeated object keys parse, the last occurrence winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


#: Path of the line's own value in the output of ``parse_wrapped``.
LINE = "$[0]"


def parse_wrapped(line: Column) -> Column:
    """One parse of ``[<line>\\n,"<digest>"]``: the input of ``single_object``.

    Materialise it once (e.g. as the output of a generator) before reading
    fields from it, as each reading would parse the line again.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit('\n,"'), F.md5(line), F.lit('"]')))


def single_object(wrapped: Column, line: Column, content: Column) -> Column:
    """``content``, or null when the line is not exactly one JSON value followed
    only by white space.

    ``content`` holds all fields wanted, read from ``wrapped`` below ``LINE``: so
    the line is checked once, and its value isn't copied out first. Object-ness is
    checked by field access: a path into a non-object gives null.
    """
    well_formed = (
        (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(line))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(well_formed, content)


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; null when the path does not exist."""
    return F.try_variant_get(v, path, "variant")


def json_string(v: Column, path: str = "$") -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    x = v if path == "$" else field(v, path)
    return F.when(F.schema_of_variant(x) == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def json_int_truncated(v: Column, path: str = "$") -> Column:
    """The JSON number at ``path`` truncated toward zero as INT, else null.

    Strings such as ``"18"``, booleans, nulls and missing values give null. A
    number outside the INT range gives the nearest INT.
    """
    x = v if path == "$" else field(v, path)
    return F.when(
        F.coalesce(F.schema_of_variant(x).rlike(_NUMBER_TYPES), F.lit(False)),
        F.greatest(F.lit(-(2.0**31)), F.least(F.lit(2.0**31 - 1), F.try_variant_get(x, "$", "double"))).cast("int"),
    )
