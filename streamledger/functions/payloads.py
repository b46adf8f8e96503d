"""Payload decoding and strict JSON object parsing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches the next number outside a string that the parser would reformat. Groups: prefix, number.
_NEXT_INEXACT_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def decode_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_invalid_utf8(data: Column) -> Column:
    """Check whether bytes are invalid UTF-8. Null is treated as valid."""
    return coalesce(~is_valid_utf8(data.cast("string")), lit(False))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, which would parse every payload
    several times. Spark never inlines generator output, so it acts as an optimization barrier.
    """
    fields = [value.alias(name) for name, value in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` with the schema ``fields_ddl`` into the struct column ``output_col``.

    The struct is null unless the entire text is a single, strictly valid JSON object whose fields
    match the declared types. String fields accept any value, serialized as compact JSON.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the middle element of an array, between two sentinel objects containing its hash. Both
    sentinels end up at their expected indexes only if the text contains exactly one value.
    """
    candidate = col("_candidate")
    items = col("_sealed.items")
    sentinel = xxhash64(candidate).cast("string")
    sentinel_json = concat(lit('{"_seal":"'), sentinel, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['),
        concat_ws(",", sentinel_json, candidate, sentinel_json),
        lit("]}"),
    )
    schema = f"items array<struct<{fields_ddl}, _seal string>>, corrupt string"
    # Parse failures are expensive, so skip text that is clearly not a JSON object.
    parsed_df = df.withColumn("_candidate", text).withColumn(
        "_sealed",
        when(
            _looks_like_json_object(candidate),
            from_json(wrapped_json, schema, _STRICT_JSON),
        ),
    )
    is_valid = (
        items.isNotNull()
        & col("_sealed.corrupt").isNull()
        & (get(items, 0)["_seal"] == sentinel)
        & (get(items, 2)["_seal"] == sentinel)
    )
    result_df = with_columns_evaluated_once(
        parsed_df, {output_col: when(is_valid, get(items, 1))}
    )
    return result_df.drop("_candidate", "_sealed")


def with_json_string_fields(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Parse ``fields`` as strings with ``with_json_object``, preserving numeric literals exactly.

    The parser converts numbers with a fraction or exponent to doubles, losing precision. To avoid
    this, they are quoted and wrapped in markers containing the text's hash, then unwrapped.
    """
    marker = col("_mark")
    marked_df = with_columns_evaluated_once(df, {"_json": text}).withColumn(
        "_mark", when(col("_json").isNotNull(), F.hex(xxhash64("_json")))
    )
    replacement = concat(lit('$1"<'), marker, lit(" $2 "), marker, lit('>"'))
    escaped_json = regexp_replace("_json", lit(_NEXT_INEXACT_NUMBER), replacement)
    parsed_df = with_json_object(
        marked_df, output_col, escaped_json, ", ".join(f"{f} string" for f in fields)
    )

    def strip_markers(field: str) -> Column:
        value = col(output_col)[field]
        for prefix, suffix in (('"<', " "), (" ", '>"'), ("<", " "), (" ", ">")):
            value = replace(value, concat(lit(prefix), marker, lit(suffix)))
        return value.alias(field)

    restored_struct = when(
        col(output_col).isNotNull(), struct(*map(strip_markers, fields))
    )
    return parsed_df.withColumn(output_col, restored_struct).drop("_json", "_mark")


def _looks_like_json_object(text: Column) -> Column:
    return text.rlike(r'\A\s*\{\s*["}]') & substring_index(text, "}", -1).rlike(
        r"\A\s*\z"
    )
