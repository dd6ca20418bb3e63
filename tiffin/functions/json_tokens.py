"""Extract JSON values by path from a document's raw tokens, entirely in the JVM.

Spark's parsers are lossy: they convert some numbers to doubles and reorder object keys. To avoid this, the
text is tokenized and Spark parses an *outline* of it, in which every value is an object holding the indices of its
first and last tokens. Any document fits the outline's schema, regardless of its structure. Each declared path then
resolves to a token range containing the original value, without whitespace.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'mismatch')"""

# Matches a string, a structural character, or a run of other non-whitespace. Validation is left to the parser.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[{}\[\],:]|[^{}\[\],:" \t\r\n]++'
_OUTLINE_SQL = """array_join(transform(tokens, (token, n) -> CASE
    WHEN token = '{' THEN concat('{"first":', n, ',"members":{')
    WHEN token = '[' THEN concat('{"first":', n, ',"elements":[')
    WHEN token IN ('}', ']') THEN concat(token, ',"last":', n, '}')
    WHEN token IN (',', ':', 'null') OR get(tokens, n + 1) = ':' THEN token || ' '
    ELSE concat('{"first":', n, ',"last":', n, ',"value":', token, '}') END), '')"""


def parse_from_tokens_sql(text: str, schema: StructType) -> str:
    """Build SQL that parses the column ``text`` with ``schema``, returning null unless it is one well-formed object.

    Numbers that a variant could store only as doubles are kept as binary, which cannot be confused with a JSON value.
    """
    outline_ddl = f"struct<{_outline_schema(schema)}, last: int, mismatch: string>"
    is_single_object = "root.mismatch IS NULL AND root.last = size(tokens) - 1"
    document_sql = f"IF({is_single_object}, {_read_node_sql('root', schema)}, NULL)"
    parsed_sql = _let(
        "root",
        f"from_json({_OUTLINE_SQL}, '{outline_ddl}', {STRICT_JSON_OPTIONS})",
        document_sql,
    )
    return _let(
        "tokens", f"regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0)", parsed_sql
    )


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _outline_schema(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        members = ", ".join(
            f"`{field.name}`: struct<{_outline_schema(field.dataType)}>"
            for field in data_type
        )
        return f"members: struct<{members}>"
    if isinstance(data_type, ArrayType):
        return f"elements: array<struct<{_outline_schema(data_type.elementType)}>>"
    return f"first: int, last: int, value: {data_type.simpleString()}"


def _read_node_sql(node: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{field.name}', {_read_node_sql(f'{node}.members.`{field.name}`', field.dataType)}"
            for field in data_type
        )
        return f"IF({node}.members IS NULL, NULL, named_struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({node}.elements, element -> {_read_node_sql('element', data_type.elementType)})"
    token = f"get(tokens, {node}.first)"
    if isinstance(data_type, StringType):
        raw_text = f"array_join(slice(tokens, {node}.first + 1, {node}.last - {node}.first + 1), '')"
        return f"IF(startswith({token}, '\"'), {node}.value, {raw_text})"
    # Outside these bounds a number is effectively zero or too large to use, and its digit count is unbounded.
    is_inexact = f"schema_of_variant({node}.value) = 'DOUBLE' AND abs(double({token})) BETWEEN 1e-300 AND 1e300"
    return f"IF({is_inexact}, CAST(binary({token}) AS variant), {node}.value)"
