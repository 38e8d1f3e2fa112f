"""Strict parsing and serialization of JSON payloads, entirely inside the JVM."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_entries,
    regexp_like,
    regexp_replace,
    reverse,
    struct,
    substr,
    to_json,
    trim,
    when,
)

# Randomized so that a payload cannot spoof the sentinel.
_SENTINEL = token_hex(6)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_malformed')"
)
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}")*+)({_NUMBER_PATTERN})(?!\s*:)'
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def _is_json_sql(text: str) -> str:
    """Build SQL that checks whether `text` is exactly one valid JSON value.

    Spark's JSON functions ignore anything after the first value, so the text is parsed as the
    array `[text, sentinel]`, where the sentinel must be the second and last element.
    """
    array_sql = f"""from_json('[' || {text} || ',"{_SENTINEL}"]', 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return f"slice({array_sql}, 2, 2) <=> array('{_SENTINEL}')"


def _parse_json_sql(text: str, schema: str) -> str:
    """Build SQL that parses the values of a JSON object as strings.

    Spark would normalize 1.50 to 1.5 and 0.0001 to 1.0E-4. If the text may contain such a number,
    its numbers are first wrapped in sentinel strings. Pass the parsed values through
    `_restore_number_literals_sql` to unwrap them.
    """
    wrapped = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"<{_SENTINEL}$2{_SENTINEL}>"')"""
    protected = f"IF({text} RLIKE '[0-9][.eE]|-0', {wrapped}, {text})"
    # Skip the extra parse if the first closing brace ends the text: there is no trailing content.
    is_single_value = f"instr({text}, '}}') = length({text}) OR {_is_json_sql(text)}"
    return f"IF({is_single_value}, from_json({protected}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def _restore_number_literals_sql(value: str) -> str:
    unwrapped = f"""regexp_replace({value}, '"?<{_SENTINEL}|{_SENTINEL}>"?', '')"""
    return f"IF(contains({value}, '{_SENTINEL}'), {unwrapped}, {value})"


def _tag_json_strings(text: str) -> Column:
    """Prefix every JSON string with "s" so that a value's first character identifies its type.

    Otherwise "1" and 1 are indistinguishable once parsed as strings.
    """
    return when(
        is_json(text), regexp_replace(text, f'"({_STRING_BODY_PATTERN})"', '"s$1"')
    )


def is_json(text: str) -> Column:
    """Check that the column is exactly one strictly valid JSON value of any type. False for null."""
    return F.expr(_is_json_sql(f"`{text}`"))


def with_json_fields(rows: DataFrame, text: str, /, **keys: str) -> DataFrame:
    """Add top-level JSON fields as string columns: `with_json_fields(rows, "data", user="name")`.

    Strings are unescaped. Other values are returned as JSON text, preserving number formatting.
    Keys must match exactly, and the last value of a duplicate key is used. The result is null for
    a missing key, a JSON null or input that is not a JSON object.
    """
    schema = ", ".join(
        f"`{key}` string" for key in dict.fromkeys([*keys.values(), "_malformed"])
    )
    field_exprs = {
        alias: _restore_number_literals_sql(f"_json.`{key}`")
        for alias, key in keys.items()
    }
    # The optimizer does not inline a generator into filters and projections, so this parses once.
    parsed = rows.selectExpr(
        "*", f"explode(array({_parse_json_sql(f'`{text}`', schema)})) AS _json"
    )
    return parsed.selectExpr(
        "* EXCEPT (_json)",
        *(
            f"IF(_json._malformed IS NULL, {expr}, NULL) `{alias}`"
            for alias, expr in field_exprs.items()
        ),
    )


def with_json_string_field(
    rows: DataFrame, text: str, key: str, output_col: str
) -> DataFrame:
    """Add one field like `with_json_fields`, but as null unless its value is a JSON string."""
    tagged = with_json_fields(
        rows.withColumn(output_col, _tag_json_strings(text)),
        output_col,
        _tagged=f"s{key}",
    )
    value = when(col("_tagged").startswith("s"), substr("_tagged", lit(2)))
    return tagged.withColumn(output_col, value).drop("_tagged")


def register_sql_functions(spark: SparkSession) -> None:
    """Register `json_field(text, key)` and `parse_int32(text)` in SQL, with the same strictness."""
    entries_sql = f"map_entries({_parse_json_sql('payload', 'map<string, string>')})"
    last_match_sql = f"aggregate({entries_sql}, string(NULL), (kept, m) -> IF(m.key = wanted, m.value, kept), "
    definitions = (
        f"json_field(payload STRING, wanted STRING) RETURN {last_match_sql} v -> {_restore_number_literals_sql('v')})",
        f"parse_int32(digits STRING) "
        f"RETURN try_cast(IF(digits RLIKE r'{_INTEGER_PATTERN}', trim(digits), NULL) AS int)",
    )
    for definition in definitions:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def explode_field_types(rows: DataFrame, text: str) -> DataFrame:
    """Return one row per top-level key of each JSON object, with `field_name` and `json_type`."""
    parsed = from_json(_tag_json_strings(text), "map<string, string>")
    entries = reverse(map_entries(parsed))
    fields = rows.withColumn("_members", explode(array(entries))).selectExpr(
        "* EXCEPT (_members)",
        "_members.key AS _keys",
        "posexplode(_members) AS (_place, _field)",
    )
    return fields.filter("array_position(_keys, _field.key) = _place + 1").selectExpr(
        "* EXCEPT (_keys, _place, _field)",
        "substring(_field.key, 2) AS field_name",
        """CASE coalesce(left(_field.value, 1), 'n')
               WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
               WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
               ELSE 'number'
           END AS json_type""",
    )


def set_json_field(text: str, key: str, value: Column) -> Column:
    """Set `key` to `value` in a JSON object. Input that is not an object is treated as `{}`."""
    field_json = to_payload(value.alias(key))
    has_fields = col(text).rlike(r'\A\s*\{\s*"') & is_json(text)
    extended = concat(regexp_replace(text, r"\}\s*\z", ","), substr(field_json, lit(2)))
    return when(has_fields, extended).otherwise(field_json)


def to_payload(*fields: str | Column) -> Column:
    """Serialize the columns to a JSON object, writing nulls as JSON null."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_int32(text: str | Column) -> Column:
    """Parse a signed 32-bit integer, or return null if invalid. `1.5` is never truncated to 1."""
    digits = when(regexp_like(text, lit(_INTEGER_PATTERN)), trim(text))
    return digits.try_cast("int")


def is_uuid(text: str | Column) -> Column:
    """Check whether the entire string is a lowercase UUID."""
    return regexp_like(text, lit(_UUID_PATTERN))
