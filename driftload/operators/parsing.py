"""Screening, parsing and event explosion.

A *record* is one payload as delivered. The loader accepts a record when its decoded text is
strict JSON holding an object, or a non-empty array of objects; each object is an *event*.
Everything else is a reject with a reason, and never reaches a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.json_text import STRING_TOKEN, parse_strict, render, tag_fractions

# Reasons a record is not loaded, in the order they are tested.
REJECT_EMPTY = "empty"
REJECT_INVALID_JSON = "invalid_json"
REJECT_NOT_OBJECT = "not_object"
REJECT_NAME_COLLISION = "name_collision"


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, without copying expensive columns into a filter.

    A plain filter on a computed column (such as a record's reject reason) is moved below the
    projection that computes it, with the column's whole expression copied into the filter, so
    the parse would run twice. Exploding a one-element array for kept rows (and NULL for the
    others) keeps the condition on the computed column.
    """
    marker = "_keep_where"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker)).drop(marker)


def record_ref(*parts: str) -> Column:
    """A record's identity as one text, its identifying columns joined by '/'."""
    return F.concat_ws("/", *[F.col(p).cast("string") for p in parts])


def screen(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``doc`` (the parsed VARIANT, NULL for rejects) and ``reason`` (NULL when accepted).

    One parse per record: the strict parse feeds both the decision and the later steps.
    """
    text = F.col(text_col)
    parsed = parse_strict(records, text_col, "doc")
    first = F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)
    elems = F.try_variant_get(F.col("doc"), "$", "array<variant>")
    all_objects = (F.size(elems) > 0) & F.forall(
        elems, lambda e: F.substring(F.to_json(e), 1, 1) == "{"
    )
    # White space as Unicode defines it, plus the ASCII separators U+001C to U+001F.
    blank = text.rlike(r"(?U)^[\s\x1c-\x1f]*\z")
    return parsed.withColumn(
        "reason",
        F.when(text.isNull() | blank, F.lit(REJECT_EMPTY))
        .when(F.col("doc").isNull(), F.lit(REJECT_INVALID_JSON))
        .when(first == "{", F.lit(None).cast("string"))
        .when((first == "[") & F.coalesce(all_objects, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(REJECT_NOT_OBJECT)),
    )


# Anything outside strings is a token by itself, even a lone quote, so that no text is lost.
_SINGLE_QUOTED = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_TOKENS = "(?s)" + STRING_TOKEN + "|" + _SINGLE_QUOTED + r"|[{}\[\],:]|[^\s{}\[\],:\"']+|[^ \t\n\r]"


def _double_quoted(token: Column) -> Column:
    """A single-quoted string with double quotes around it; others stay."""
    inner = F.regexp_extract_all(F.substr(token, F.lit(2), F.length(token) - 2), F.lit(r"(?s)\\.|[^\\]"), F.lit(0))
    plain = F.transform(inner, lambda c: F.when(c == "\\'", "'").when(c == '"', '\\"').otherwise(c))
    return F.when((F.length(token) > 1) & F.startswith(token, F.lit("'")), F.concat(F.lit('"'), F.array_join(plain, ""), F.lit('"'))).otherwise(token)


def _is_one_value(tokens: Column) -> Column:
    """True if the first token opens an object or array that the last one closes, so nothing follows it and nothing is cut off."""
    step = lambda t: F.when(t.isin("{", "["), 1).when(t.isin("}", "]"), -1).otherwise(0)
    depth = F.aggregate(
        tokens, F.struct(F.lit(0).alias("now"), F.lit(0).alias("closed")),
        lambda d, t: F.struct((d["now"] + step(t)).alias("now"), (d["closed"] + F.when(d["now"] + step(t) <= 0, 1).otherwise(0)).alias("closed")),
    )
    return (depth["now"] == 0) & (depth["closed"] == 1)


def screen_mended(records: DataFrame, text_col: str = "text") -> DataFrame:
    """Like ``screen``, but four defects that leave no doubt about the content are allowed, alone or together.

    They are a byte-order mark before the text, strings in single quotes, a comma after the last member or element, and a key given twice,
    of which the last value counts. Text that is cut off is never completed.
    """
    tokens = F.regexp_extract_all(F.regexp_replace(F.col(text_col), "^\ufeff", ""), F.lit(_TOKENS), F.lit(0))
    tokens = F.filter(tokens, lambda t: ~t.isin(" ", "\t", "\n", "\r"))
    before = lambda i: F.get("_tokens", i - 1)
    is_last = lambda t, i: (t == ",") & F.get("_tokens", i + 1).isin("}", "]") & ~F.coalesce(before(i), F.lit(",")).isin(",", ":", "{", "[")
    staged = records.withColumn("_tokens", tokens)
    kept = F.transform(F.transform("_tokens", lambda t, i: F.when(~is_last(t, i), t)), lambda t: _double_quoted(t))
    staged = staged.withColumn("_mended", F.when(_is_one_value(F.col("_tokens")), tag_fractions(F.array_join(kept, " "))))
    session = records.sparkSession
    setting = "spark.sql.variant.allowDuplicateKeys"
    strict = session.conf.get(setting)
    session.conf.set(setting, "true")
    try:
        parsed = staged.withColumn("doc", F.try_parse_json("_mended"))
        parsed.schema  # the setting is read when the parse is planned
    finally:
        session.conf.set(setting, strict)
    elements = F.try_variant_get("doc", "$", "array<variant>")
    holds_events = is_object(F.col("doc")) | ((F.size(elements) > 0) & F.forall(elements, is_object))
    reason = F.when(F.col("doc").isNull(), F.lit(REJECT_INVALID_JSON)).when(~F.coalesce(holds_events, F.lit(False)), F.lit(REJECT_NOT_OBJECT))
    return parsed.withColumn("reason", reason).drop("_tokens", "_mended")


def explode_events(screened: DataFrame, ref_col: str = "record_ref") -> DataFrame:
    """One row per event of every accepted record: ``element``, ``event_ref`` and ``event``.

    A plain object is element 0; an array gives one event per element, by 0-based position.
    """
    doc = F.col("doc")
    # Rejects explode a NULL array into no rows. Filtering on ``reason`` instead would let the
    # optimizer copy the whole parse into the filter and parse every record twice.
    events = F.when(
        F.col("reason").isNull(), F.coalesce(F.try_variant_get(doc, "$", "array<variant>"), F.array(doc))
    )
    out = screened.select("*", F.posexplode(events).alias("element", "event"))
    return out.drop("doc", "reason").withColumn(
        "event_ref", F.concat_ws("/", F.col(ref_col), F.col("element").cast("string"))
    )


def attributes(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Top-level attributes of each event: ``event_ref``, ``keep`` columns, ``attribute`` and
    ``value`` (VARIANT). JSON nulls are left out."""
    keep = keep or []
    members = F.try_variant_get(F.col("event"), "$", "map<string,variant>")
    exploded = events.select("event_ref", *keep, F.explode(members).alias("attribute", "value"))
    return exploded.filter(~F.is_variant_null("value"))


def is_empty_object(value: Column) -> Column:
    """True for ``{}``; decided from the value's members, without rendering it."""
    return F.coalesce(F.size(F.try_variant_get(value, "$", "map<string,variant>")) == 0, F.lit(False))


def is_object(value: Column) -> Column:
    """True when the VARIANT value is a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def attribute_texts(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Top-level attributes rendered: ``attribute``, ``value`` (canonical text) and ``kind``.

    Attributes holding an empty object are left out, as no column could hold them.
    """
    a = attributes(events, keep)
    a = a.filter(~is_empty_object(F.col("value")))
    r = render(a, "value")
    return r.drop("value", "json").withColumnRenamed("text", "value")


def drop_attributes(attrs: DataFrame, names: list[str]) -> DataFrame:
    """Remove the named top-level attributes; names an event lacks are ignored.

    Names match exactly, with case (a ``_METADATA`` key stays). Only top-level attributes go:
    a nested attribute of the same name stays inside its parent's value.
    """
    if not names:
        return attrs
    return attrs.filter(~F.col("attribute").isin(*names))
