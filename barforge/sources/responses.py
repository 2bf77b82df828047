"""Decode landed vendor responses: classify each attempt and type its bars.

Bodies are parsed once, row by row, into typed columns; a corrupt-record column
catches values of another type. The raw body is dropped right after, so later
shuffles move typed bars rather than JSON text.

Envelope rules for HTTP 200: the body must be one JSON object (field names
match exactly, unknown fields are ignored) whose ``results``, when present and
not null, is an array of objects in which ``t`` is an integer; ``o h l c vw``
are numbers; and ``v``/``n`` are counts (see ``count_value``). Absent or null
values are allowed everywhere. A body breaking these rules is bad JSON and
retryable. A well-formed ``OK`` is kept unless it carries a non-empty
``next_url`` (a truncated answer, fatal); ``DELAYED`` is skipped; any other
status is fatal. Transport errors and 429 are retryable; any other HTTP status
is fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numbers import DECIMAL_TEXT, double_to_long

KEEP, SKIP, RETRYABLE, FATAL = "keep", "skip", "retryable", "fatal"

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
COUNT_FIELDS = ["v", "n"]
PRICE_FIELDS = ["o", "h", "l", "c", "vw"]


def _field(e: Column, name: str) -> Column:
    return F.variant_get(e, f"$.{name}", "variant")


def token_kind(value: Column) -> Column:
    """'absent', 'null', 'number', 'string', or 'other' for a VARIANT field value."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("absent"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.isin(*_INTEGER_KINDS) | schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(schema == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


def count_value(e: Column, name: str) -> Column:
    """A count read the way the vendor's clients read it.

    A JSON number, or a string holding a plain decimal number, is read as a
    64-bit double and truncated toward zero; absent or null is 0; anything else
    (booleans, objects, words, values outside 64 bits) is null, i.e. rejected.
    """
    value = _field(e, name)
    kind = token_kind(value)
    text = F.try_variant_get(value, "$", "string")
    as_double = (
        F.when(kind == "number", F.try_variant_get(value, "$", "double"))
        .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )
    return F.when(kind.isin("absent", "null"), F.lit(0).cast("long")).otherwise(double_to_long(as_double))


def one_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else.

    Parsers stop after the first value; put in brackets, a second one breaks the array.
    """
    braces = F.regexp_like(body, F.lit(r"^\s*\{")) & F.regexp_like(body, F.lit(r"\}\s*$"))
    several = F.regexp_like(body, F.lit(r"\}\s*[,{]")) & ~F.coalesce(
        F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False)
    )
    return braces & ~several


def one_value(body: Column) -> Column:
    """Whether a text is a single JSON value: parsers of one value ignore whatever follows it.

    A second value breaks the array around it; one behind a closing bracket breaks the outer array.
    """
    inner = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    outer = F.json_array_length(F.concat(F.lit("[["), body, F.lit("]]")))
    return F.coalesce((inner == 1) & (outer == 1), F.lit(False))


def results_elements(body: Column) -> tuple[Column, Column]:
    """Whether a body is an object with a results array, and that array's elements as VARIANT values."""
    doc = F.try_parse_json(body)
    kind = F.schema_of_variant(F.variant_get(doc, "$.results", "variant"))
    shaped = F.schema_of_variant(doc).startswith("OBJECT") & one_object(body) & kind.startswith("ARRAY")
    return F.coalesce(shaped, F.lit(False)), F.try_variant_get(doc, "$.results", "array<variant>")


# The envelope as typed columns. Counts are read as text so that numbers,
# numeric strings and words can all be told apart by one rule; any other type
# mismatch (a float t, a string price, a non-object element, a results value
# that is not an array) lands the raw body in ``_corrupt``.
ENVELOPE = (
    "struct<results: array<struct<t: bigint, o: double, h: double, l: double, c: double, "
    "v: string, vw: double, n: string>>, status: string, next_url: string, _corrupt: string>"
)
_TYPED_BARS = "array<struct<t:bigint,o:double,h:double,l:double,c:double,v:bigint,vw:double,n:bigint>>"


def count_text(text: Column) -> Column:
    """A count given as JSON text: absent or null is 0; a decimal number is truncated; else null."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(
        F.when(text.rlike(DECIMAL_TEXT), double_to_long(text.try_cast("double")))
    )


def _finite(x: Column) -> Column:
    return x.isNull() | ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def _typed_element_ok(e: Column) -> Column:
    ok = e.isNotNull() & count_text(e["v"]).isNotNull() & count_text(e["n"]).isNotNull()
    for name in PRICE_FIELDS:
        ok = ok & _finite(e[name])
    return ok


def _decoded(e: Column) -> Column:
    n = count_text(e["n"])
    return F.struct(
        F.coalesce(e["t"], F.lit(0).cast("long")).alias("t"),
        F.coalesce(e["o"], F.lit(0.0)).alias("o"),
        F.coalesce(e["h"], F.lit(0.0)).alias("h"),
        F.coalesce(e["l"], F.lit(0.0)).alias("l"),
        F.coalesce(e["c"], F.lit(0.0)).alias("c"),
        count_text(e["v"]).alias("v"),
        F.when(e["vw"] != 0, e["vw"]).alias("vw"),
        F.when(n != 0, n).alias("n"),
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``disposition``, ``reason`` and the typed ``bars`` array; drop the raw body.

    ``bars`` holds the decoded results for well-formed 200 bodies (empty when
    the body has none) and is null otherwise. Bodies are parsed once, into
    typed columns, with a corrupt-record column catching type mismatches.
    """
    doc = F.from_json(F.col("body"), ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    parsed = responses.withColumn("_doc", doc)
    shape = one_object(F.col("body"))
    results = F.col("_doc.results")
    well_formed = F.coalesce(
        shape & F.col("_doc._corrupt").isNull() & (results.isNull() | F.forall(results, _typed_element_ok)),
        F.lit(False),
    )
    # next_url counts only as a string; the rare rows that carry one are checked
    # on the exact token kind.
    next_text = F.coalesce(F.col("_doc.next_url"), F.lit(""))
    truncated = F.when(
        next_text != "",
        F.coalesce(F.schema_of_variant(F.variant_get(F.try_parse_json(F.col("body")), "$.next_url", "variant")) == "STRING", F.lit(False)),
    ).otherwise(F.lit(False))
    parsed = parsed.withColumns({"_well_formed": well_formed, "_status": F.col("_doc.status"), "_truncated": truncated})
    status = F.col("http_status")
    disposition = (
        F.when(status.isNull() | (status == 429), F.lit(RETRYABLE))
        .when(status != 200, F.lit(FATAL))
        .when(~F.col("_well_formed"), F.lit(RETRYABLE))
        .when(F.col("_status") == "OK", F.when(F.col("_truncated"), F.lit(FATAL)).otherwise(F.lit(KEEP)))
        .when(F.col("_status") == "DELAYED", F.lit(SKIP))
        .otherwise(F.lit(FATAL))
    )
    reason = (
        F.when(status.isNull(), F.lit("transport error"))
        .when(status == 429, F.lit("rate limited (HTTP 429)"))
        .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string")))
        .when(~F.col("_well_formed"), F.lit("bad JSON"))
        .when(F.col("_status") == "OK", F.when(F.col("_truncated"), F.lit("truncated: next_url set")))
        .when(F.col("_status") == "DELAYED", F.lit("delayed data"))
        .otherwise(F.concat(F.lit("status "), F.coalesce(F.col("_status"), F.lit("missing"))))
    )
    typed = F.when(
        (status == 200) & F.col("_well_formed"),
        F.coalesce(F.transform(results, _decoded), F.array().cast(_TYPED_BARS)),
    )
    return parsed.withColumns({"disposition": disposition, "reason": reason, "bars": typed}).drop(
        "_doc", "_well_formed", "_status", "_truncated", "body", "error"
    )


def count_cells(responses: DataFrame) -> DataFrame:
    """One row per results element and count field of bodies that are objects with a results array.

    ``raw_kind`` names the JSON token and ``raw`` is its text; ``value`` is the coerced integer and ``ok``
    says whether it was accepted.
    """
    has_results, elements = results_elements(F.col("body"))
    shaped = responses.where(has_results).select("response_id", F.posexplode(elements).alias("pos", "e"))
    cells = shaped.select(
        "response_id",
        "pos",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("field"),
                    token_kind(_field(F.col("e"), name)).alias("raw_kind"),
                    count_value(F.col("e"), name).alias("value"),
                    F.to_json(_field(F.col("e"), name)).alias("raw"),
                )
                for name in COUNT_FIELDS
            ])
        ).alias("cell"),
    )
    return cells.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "cell.field",
        F.when(F.col("cell.raw_kind").isin("absent", "null", "number", "string"), F.col("cell.raw_kind"))
        .otherwise(F.lit("other"))
        .alias("raw_kind"),
        "cell.value",
        F.col("cell.value").isNotNull().alias("ok"),
        "cell.raw",
    )
