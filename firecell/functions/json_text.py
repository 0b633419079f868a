"""Strict reading of JSON object text with built-in expressions.

Members are parsed into variants so their JSON type is known: ``"61.5"`` is a
string and ``61.5`` a number, ``true`` is a boolean, and a JSON ``null`` is a
variant null while an absent member is a SQL null.  The tokens ``NaN``,
``Infinity`` and ``-Infinity`` read as those doubles.  Keys are case-sensitive,
single quotes are not accepted, and a repeated key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firecell.operators.columns import evaluate_once

CORRUPT = "_corrupt"
# White space JSON allows around a value: space, tab, carriage return, line feed.
JSON_SPACE_CHARS = " \t\r\n"
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def variant_members(text: Column, names) -> Column:
    """Parse object text into a struct of the named members as variants.

    The struct also holds ``_corrupt``, set when the text is not valid JSON
    or is a JSON value other than an object.
    """
    ddl = ", ".join(f"`{n}` variant" for n in names) + f", `{CORRUPT}` string"
    return F.from_json(text, ddl, PARSE_OPTIONS)


def with_members(df: DataFrame, text: Column, names, prefix: str) -> DataFrame:
    """Parse ``text`` once per row and add each named member as a variant
    column ``<prefix><name>``, plus ``<prefix>_corrupt`` (see ``variant_members``).

    The members come out of a one-element generator as top-level columns, so
    the text is parsed once however many expressions use them.
    """
    out = [f"{prefix}{n}" for n in names] + [f"{prefix}{CORRUPT}"]
    return df.select("*", F.inline(F.array(variant_members(text, names))).alias(*out))


def stands_alone(text: Column, kind: str) -> Column:
    """True when ``text`` is one JSON value of a kind ('OBJECT' or 'ARRAY') and nothing else.

    The parser stops where a value ends and ignores what follows.  Text that
    reads as one list element and as one member value cannot hold more than
    the value: what closes or continues a list breaks an object, and the other
    way round.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<variant>", PARSE_OPTIONS)
    member = variant_members(F.concat(F.lit('{"v":'), text, F.lit(',"w":0}')), ("w",))
    return ((F.size(listed) == 2) & F.startswith(F.schema_of_variant(F.get(listed, F.lit(0))), F.lit(kind))
            & member[CORRUPT].isNull() & member["w"].isNotNull())


def is_object_text(text: Column, corrupt: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it aside,
    given the corrupt-record column of its parse.

    Never null: null, empty or blank text is not an object.
    """
    bare = F.btrim(text, F.lit(JSON_SPACE_CHARS))
    shaped = corrupt.isNull() & bare.startswith("{") & bare.endswith("}")
    # An object with one closing brace ends at it; with more there may be text behind it.
    ends_once = F.when(F.instr(bare, "}") == F.length(bare), True).otherwise(stands_alone(text, "OBJECT"))
    # The parser also takes spellings of infinity that JSON feeds do not use.
    bare_tokens = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    odd_number = F.when(F.rlike(text, F.lit(r"[+]Inf|INF")), F.rlike(bare_tokens, F.lit(r"[+]Inf|INF"))).otherwise(False)
    return F.coalesce(F.when(shaped, ends_once & ~odd_number), F.lit(False))


def kind_of(type_name: Column) -> Column:
    """The JSON type of a parsed member from its variant type name
    (``schema_of_variant``): 'absent', 'null', 'integer', 'number', 'string',
    'boolean', 'object' or 'array'.  Only cheap string tests, so compute the
    type name once (see ``with_member_kinds``) and classify it here."""
    t = type_name
    return (F.when(t.isNull(), F.lit("absent"))
            .when(t == "VOID", F.lit("null"))
            .when(t.isin(*_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)")), F.lit("integer"))
            .when(t.isin(*_FLOAT_TYPES) | t.startswith("DECIMAL("), F.lit("number"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(t)))


def with_member_kinds(df: DataFrame, member_prefix: str, names, prefix: str = "_k_") -> DataFrame:
    """Add ``<prefix><name>``: the JSON type of each member column
    ``<member_prefix><name>`` (as added by ``with_members``).

    Each member's variant type is computed once per row, then classified.
    """
    typed = evaluate_once(df, {f"__type_{n}": F.schema_of_variant(F.col(f"{member_prefix}{n}")) for n in names})
    kinds = evaluate_once(typed, {f"{prefix}{n}": kind_of(F.col(f"__type_{n}")) for n in names})
    return kinds.drop(*[f"__type_{n}" for n in names])


def is_number_kind(kind: Column) -> Column:
    return kind.isin("integer", "number")


def as_double(member: Column, kind: Column) -> Column:
    """A number member as a double (integers widened); null otherwise."""
    return F.when(is_number_kind(kind), F.try_variant_get(member, "$", "double"))


def as_string(member: Column, kind: Column) -> Column:
    """A string member's unescaped value; null otherwise."""
    return F.when(kind == "string", F.try_variant_get(member, "$", "string"))
