"""Parse JSON documents against a declared schema, with strict syntax checks and lenient type handling.

A schema declares text fields as ``string`` and numeric fields as ``variant``. A variant preserves both
the original digits and whether they were quoted, which :func:`amount` and :func:`integer` need.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tiffin.functions.json_tokens import STRICT_JSON_OPTIONS, parse_from_tokens_sql
from tiffin.functions.money import MEASURE_TYPE, MONEY_TYPE

# Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the text
# is parsed as the first element of a two-element array whose second element is this sentinel.
# The sentinel's value is a hash of the text, so the input cannot spoof it.
_SENTINEL_KEY = "end_5f0c9a7e41d2"
_LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# Maps the prefix of a variant's Spark type to its JSON type. Unlisted types are numbers.
_JSON_TYPES = "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null')"

# A quoted amount: digits with an optional minus sign and an optional fractional part.
_QUOTED_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# An amount of up to this many characters fits a decimal with this scale.
_PARSE_SCALE = 18


def parse_documents(df: DataFrame, text: str, fields: str) -> DataFrame:
    """Parse the column ``text`` into a new ``document`` struct column with the declared ``fields``.

    ``document`` is null unless the text is exactly one well-formed JSON object. A field with a mismatched
    structure becomes null without affecting other fields, and duplicate keys resolve to the last value.
    A non-string value in a string field is returned as its original JSON text, without whitespace.

    Most documents need a single typed pass. Only those that do not match the schema, or whose values
    that pass may have altered, are reparsed from their raw tokens.
    """
    schema = f"struct<{_SENTINEL_KEY}: array<struct<{fields}, {_SENTINEL_KEY}: bigint>>, mismatch: string>"
    typed_df = df.selectExpr(
        "*",
        _evaluate_once_sql(
            f"from_json({_wrap_with_sentinel_sql(text)}, '{schema}', {STRICT_JSON_OPTIONS})",
            "_typed",
        ),
    )
    return typed_df.selectExpr(
        "* EXCEPT (_typed)",
        _evaluate_once_sql(_parse_document_sql(text, fields), "document"),
    )


def explode_document_fields(df: DataFrame, text: str) -> DataFrame:
    """Explode each JSON object into one row per top-level ``field``, with the ``json_type`` of its value.

    Side effect: configures the session's variant parser to accept duplicate keys and keep the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair_sql = f"try_variant_get(try_parse_json({_wrap_with_sentinel_sql(text)}), '$.{_SENTINEL_KEY}', 'array<map<string, variant>>')"
    json_type_sql = (
        f"coalesce({_JSON_TYPES}[left(schema_of_variant(_value), 3)], 'number')"
    )
    return (
        df.selectExpr("*", _evaluate_once_sql(pair_sql, "_pair"))
        .filter(_ends_at_sentinel_sql("_pair", text))
        .selectExpr("*", "explode(get(_pair, 0)) AS (field, _value)")
        .selectExpr("* EXCEPT (_pair, _value)", f"{json_type_sql} AS json_type")
    )


def to_lossless_json(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON object, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*columns), _LOSSLESS_JSON)


def amount(value: Column) -> Column:
    """Cast a variant to money, rounding half away from zero to two decimals. Return null if invalid or on overflow."""
    return F.coalesce(
        F.to_json(value).try_cast(MONEY_TYPE),
        _variant_to_number_text(value).try_cast(MONEY_TYPE),
    )


def precise_amount(value: Column) -> Column:
    """Cast a variant to a fact measure, rounding half-even to five decimals. Return null if invalid or on overflow."""
    text = F.to_json(value)
    # Fast path: nearly all amounts are short numbers, which skip the regex cost.
    short_number = F.when(F.octet_length(text) <= _PARSE_SCALE, text).try_cast(
        f"decimal(38,{_PARSE_SCALE})"
    )
    # A cast rounds half up using all digits. Half-even differs only on ties, which have no seventh decimal place.
    number_text = _variant_to_number_text(value)
    six_decimals = number_text.try_cast("decimal(37,6)")
    is_exact = _significant_digits(six_decimals.cast("string")) == _significant_digits(
        number_text
    )
    fallback_amount = F.when(is_exact, F.bround(six_decimals, 5)).otherwise(
        number_text.try_cast(MEASURE_TYPE)
    )
    return F.coalesce(
        F.bround(short_number, 5).try_cast(MEASURE_TYPE),
        fallback_amount.try_cast(MEASURE_TYPE),
    )


def integer(value: Column, width: str = "int") -> Column:
    """Cast a JSON integer variant to type ``width``. Return null on overflow or for values like ``"2"`` and ``2.0``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.to_json(value).try_cast(width)
    )


@cache
def _parse_document_sql(text: str, fields: str) -> str:
    """Build SQL that returns the typed result if it is valid and lossless, falling back to token-based parsing."""
    schema = StructType.fromDDL(f"struct<{fields}>")
    pair_sql = f"_typed.{_SENTINEL_KEY}"
    typed_sql = f"get({pair_sql}, 0)"
    is_valid = f"_typed.mismatch IS NULL AND {_ends_at_sentinel_sql(pair_sql, text)} AND {typed_sql} IS NOT NULL"
    fields_sql = ", ".join(f"{typed_sql}.`{name}` AS `{name}`" for name in schema.names)
    is_exact = f"({_may_lose_precision_sql(typed_sql, schema)}) IS NOT TRUE"
    return f"IF({is_valid} AND {is_exact}, struct({fields_sql}), {parse_from_tokens_sql(text, schema)})"


def _may_lose_precision_sql(value: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether a value may have been parsed as a double, losing its original digits."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _may_lose_precision_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value}, element -> {_may_lose_precision_sql('element', data_type.elementType)})"
    if isinstance(data_type, StringType):
        is_fractional = (
            f"contains({value}, '.') AND btrim({value}, '-.0123456789E') = ''"
        )
        is_zero_or_infinite = f"""{value} IN ('0', '"Infinity"', '"-Infinity"')"""
        return f"startswith({value}, '{{') OR startswith({value}, '[') OR {is_fractional} OR {is_zero_or_infinite}"
    return f"schema_of_variant({value}) = 'DOUBLE'"


def _wrap_with_sentinel_sql(text: str) -> str:
    return f"""concat('{{"{_SENTINEL_KEY}":[', {text}, ',{{"{_SENTINEL_KEY}":', xxhash64({text}), '}}]}}')"""


def _ends_at_sentinel_sql(pair_sql: str, text: str) -> str:
    return f"try_cast(get({pair_sql}, 1).{_SENTINEL_KEY} AS bigint) = xxhash64({text})"


def _evaluate_once_sql(value: str, alias: str) -> str:
    """Build SQL that evaluates ``value`` once per row. Catalyst inlines projections into filters, but not generators."""
    return f"explode_outer(array({value})) AS {alias}"


def _variant_to_number_text(value: Column) -> Column:
    """Cast a variant to a string, losslessly for numbers. Return null for strings that are not valid amounts."""
    text = value.cast("string")
    return F.when(
        (F.schema_of_variant(value) != "STRING") | text.rlike(_QUOTED_AMOUNT_PATTERN),
        text,
    )


def _significant_digits(number_text: Column) -> Column:
    return F.btrim(F.regexp_replace(number_text, "[eE].*|[-.]", ""), F.lit("0"))
