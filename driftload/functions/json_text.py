"""Strict JSON screening and the canonical text of JSON values held as VARIANT.

Every cell the loader reports is rendered the same way, so results from different batches,
sources and jobs compare exactly:

* strings as they are;
* integers as plain digits, other numbers in their shortest decimal form without an exponent;
* ``true`` / ``false``;
* arrays and objects as compact JSON with object keys in code-point order and null members
  left out.

Heavy values (the parsed document, its rendering, a text's token skeleton) are added as
columns once and referenced by name, so that each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string token: a quote, runs of plain characters and escapes, a quote. Written
# unrolled and possessive so that long strings do not deepen the regex engine's stack.
STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A JSON number token as RFC 8259 writes it.
_NUMBER_TOKEN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# A fraction written without an exponent, not followed by more of a number.
_PLAIN_FRACTION = r"(-?(?:0|[1-9][0-9]*)\.[0-9]+)(?![0-9eE.])"
# JSON insignificant white space.
_JSON_SPACE = r"[ \t\n\r]+"
# Characters a skeleton may hold: structure, "" for strings, 0 for numbers, literal letters.
_SKELETON_CHARS = r'^[{}\[\],:"0truefalsn]*$'


def _regex(c: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(c, F.lit(pattern), F.lit(replacement))


def tag_fractions(text: Column) -> Column:
    """Append ``e0`` to every fraction written without an exponent, outside strings.

    Spark's parser keeps such numbers as decimals with trailing zeros dropped, so ``11.0``
    would render as ``11``; with an exponent it keeps a double, rendered ``11.0``. The value is
    unchanged. Each match reaches from the end of the last one to the next fraction and steps over strings whole, so digits
    inside them are never touched.
    """
    return _regex(text, r"\G((?:[^\"0-9]++|" + STRING_TOKEN + "|(?!" + _PLAIN_FRACTION + ")[0-9]++)*+)" + _PLAIN_FRACTION, "$1$3e0")


def skeleton(json: Column) -> Column:
    """The token skeleton of JSON text: strings as "", numbers as 0, no white space."""
    s = _regex(json, STRING_TOKEN, '""')
    s = _regex(s, _NUMBER_TOKEN, "0")
    return _regex(s, _JSON_SPACE, "")


def _char_bag(s: Column) -> Column:
    return F.array_sort(F.split(s, ""))


def parse_strict(df: DataFrame, text_col: str, out_col: str = "doc") -> DataFrame:
    """Add ``out_col``: the text parsed as VARIANT, or NULL unless it is strict RFC 8259 JSON.

    Rejected: single quotes, trailing commas, a byte-order mark, a key twice in one object,
    leading zeros, NaN, raw control characters in strings, and anything after the value.
    Spark's parser stops after the first complete value, so the text's token skeleton is
    compared with that of the parsed value's rendering: the rendering has exactly the same
    tokens, in another key order, so equal bags of skeleton characters mean nothing trails the
    value. Fractions are held as doubles, integers as BIGINT (DECIMAL beyond 64 bits).

    Rendering costs more than parsing. So the text is first read as the first element of an array whose second and last one is the
    text's own digest. Only a single whole value leaves the array like that. What can't be read in this way is parsed by itself and rendered.
    """
    staged = df.withColumn("_tagged", tag_fractions(F.col(text_col))).withColumn("_digest", F.sha2(text_col, 256))
    staged = staged.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), "_tagged", F.lit(',"'), "_digest", F.lit('"]'))))
    single = (F.try_variant_get("_pair", "$[1]", "string") == F.col("_digest")) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    staged = staged.withColumn("_single", F.when(single, F.try_variant_get("_pair", "$[0]", "variant")))
    staged = staged.withColumn("_parsed", F.when(F.col("_single").isNull(), F.try_parse_json("_tagged"))).withColumn("_rendered", F.to_json("_parsed"))
    doc = F.coalesce("_single", F.when(_whole(F.col("_tagged"), F.col("_rendered")), F.col("_parsed")))
    return staged.withColumn(out_col, doc).drop("_tagged", "_digest", "_pair", "_single", "_parsed", "_rendered")


def _closers(s: Column) -> Column:
    return F.length(s) - F.length(F.regexp_replace(s, F.lit(r"[}\]]"), F.lit("")))


def _whole(text: Column, rendered: Column) -> Column:
    """True when nothing but white space follows the parsed value in ``text``.

    Fast path: when the text has no ``\\u`` escape, strings render with exactly the brackets
    they were written with, so the text ends with the value's closing bracket and holds no
    more closing brackets than the rendering exactly when nothing trails the value. Otherwise
    the token skeletons are compared as bags of characters.
    """
    last = F.substring(F.rtrim(text, F.lit(" \t\n\r")), -1, 1)
    fast = (F.instr(text, "\\u") == 0) & last.isin("}", "]")
    fast_ok = _closers(text) == _closers(rendered)
    skel, vskel = skeleton(text), skeleton(rendered)
    slow_ok = skel.rlike(_SKELETON_CHARS) & (_char_bag(skel) == _char_bag(vskel))
    return rendered.isNotNull() & F.when(fast, fast_ok).otherwise(slow_ok)


def _strip_null_members(json: Column) -> Column:
    """Remove ``"key":null`` members from compact JSON, at any depth; array nulls stay."""
    key_null = STRING_TOKEN + ":null"
    s = _regex(json, r"\{(?:" + key_null + r",)*" + key_null + r"\}", "{}")
    s = _regex(s, r"\{(?:" + key_null + r",)+", "{")
    return _regex(s, "," + key_null + r"(?=[,}])", "")


def kind_of_json(j: Column) -> Column:
    """The JSON type of a value from its compact rendering ``j``.

    string, integer, fraction, boolean, array, object or null. An integer is a number written
    without '.', 'e' or 'E'; since :func:`parse_strict` holds every such number as a double, a
    fraction's rendering always shows '.', and an integer's only digits.
    """
    first = F.substring(j, 1, 1)
    return (
        F.when(j.isNull(), F.lit(None).cast("string"))
        .when(first == '"', F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when((first == "t") | (first == "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .when(j.rlike("[.E]"), F.lit("fraction"))
        .otherwise(F.lit("integer"))
    )


# A string token, a number with an exponent as Java writes doubles, or a run of anything else.
_EXPONENT_NUMBER = r"-?[0-9]\.[0-9]+E-?[0-9]+"
_TOKENS = STRING_TOKEN + "|" + _EXPONENT_NUMBER + r"|[^\"0-9-]+|[0-9-]"


def _plain_decimal(number: Column) -> Column:
    """A number such as ``1.25E-7`` or ``1.2E10`` with its point moved and no exponent; its digits stay."""
    sign = F.when(F.startswith(number, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    whole = F.regexp_extract(number, r"([0-9])\.", 1)
    part = F.regexp_replace(F.regexp_extract(number, r"\.([0-9]+)E", 1), F.lit("^0$"), F.lit(""))
    power = F.regexp_extract(number, r"E(-?[0-9]+)", 1).cast("int")
    after = F.substr(part, power + 1)
    large = F.concat(
        whole, F.substr(part, F.lit(1), power), F.repeat(F.lit("0"), power - F.length(part)), F.lit("."),
        F.when(after == "", F.lit("0")).otherwise(after),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), whole, part)
    return F.concat(sign, F.when(power > 0, large).otherwise(small))


def without_exponents(json: Column) -> Column:
    """Compact JSON with every number written without an exponent; strings stay as they are."""
    tokens = F.regexp_extract_all(json, F.lit(_TOKENS), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^" + _EXPONENT_NUMBER), _plain_decimal(t)).otherwise(t)), "")
    return F.when(json.rlike(_EXPONENT_NUMBER), plain).otherwise(json)


def text_of_json(variant: Column, j: Column, kind: Column) -> Column:
    """The canonical text of a value (see the module doc); NULL for a JSON null."""
    return (
        F.when(kind == "string", F.variant_get(variant, "$", "string"))
        .when((kind == "object") | (kind == "array"), _strip_null_members(j))
        .when(kind.isin("integer", "fraction", "boolean"), j)
    )


def json_of_json(j: Column, kind: Column) -> Column:
    """The value as compact JSON: strings stay quoted and escaped, the rest as its text."""
    return F.when(kind == "string", j).when((kind == "object") | (kind == "array"), _strip_null_members(j)).otherwise(j)


# What a string's JSON form escapes.
_ESCAPED = r'["\\\x00-\x1f]'


def render(df: DataFrame, variant_col: str = "value") -> DataFrame:
    """Add ``json`` (compact rendering), ``kind`` (JSON type) and ``text`` (canonical text).

    Strings, which most values are, get their text without being rendered as JSON.
    """
    value = F.col(variant_col)
    out = df.withColumn("_string", F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string")))
    out = out.withColumn("_json", F.when(F.col("_string").isNull(), F.to_json(value))).withColumn("_json", without_exponents(F.col("_json")))
    out = out.withColumn("kind", F.when(F.col("_string").isNotNull(), F.lit("string")).otherwise(kind_of_json(F.col("_json"))))
    quoted = F.when(F.col("_string").rlike(_ESCAPED), F.to_json(value)).otherwise(F.concat(F.lit('"'), "_string", F.lit('"')))
    out = out.withColumn("json", F.coalesce("_json", quoted))
    return out.withColumn("text", F.coalesce("_string", text_of_json(value, F.col("_json"), F.col("kind")))).drop("_string", "_json")
