"""Reading the JSON specification document (``work_order_services_json.fields``).

A document is an object with ``serviceConditions`` {completion_season,
completion_year} and ``areaDetails``: normally an array of area objects,
sometimes an object whose member values are the areas.  Text that is not one
well-formed JSON value is treated as a missing document everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.functions.columns import col

# Keys of one area object, in the order the reports use them.
AREA_KEYS = ("area_sq_ft_total", "area_app_rate", "area_new_app_rate",
             "area_est_box_count", "area_type", "area_length")

AREA_SCHEMA = T.StructType([T.StructField(k, T.StringType(), True) for k in AREA_KEYS])
_TOP_SCHEMA = T.StructType([T.StructField("areaDetails", T.StringType(), True)])


# Everything up to a number outside strings, and the number, which must not be an object's key.
_BARE_NUMBER = (r'(?s)\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)')


def spelled_numbers(fields) -> Column:
    """The document text with each number in quotes.

    Spark's JSON readers rewrite numbers (2.50 as 2.5, 1e3 as 1000.0).  As strings they come
    back the way they were written."""
    return F.regexp_replace(col(fields), _BARE_NUMBER, '$1"$2"')


def valid_document(fields) -> Column:
    """The document text if it is one well-formed JSON value, else null."""
    f = col(fields)
    return F.when(parse_document(f).isNotNull(), f)


def is_invalid_document(fields) -> Column:
    """True for non-null text that is not one well-formed JSON value."""
    f = col(fields)
    return f.isNotNull() & parse_document(f).isNull()


def parse_document(fields) -> Column:
    """The document parsed once into a VARIANT; null when it is missing or not one
    well-formed JSON value.  Project it once and read every field from it.

    Spark's parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of an array that ends in a hash of the text: only if the
    hash is found in second place did the text hold one value and nothing else."""
    f = col(fields)
    mark = F.xxhash64(f)
    both = F.try_parse_json(F.concat(F.lit("["), f, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "long") == mark,
                  F.try_variant_get(both, "$[0]", "variant"))


def variant_text(doc, path: str, fields=None) -> Column:
    """Scalar at ``path`` of a parsed document as text: a string unquoted, a number or
    boolean as its JSON text; null when missing, JSON null, an object or an array.

    A VARIANT keeps a number's value, not its spelling.  With ``fields``, the document's
    text, a number that can be spelled in several ways is read from there instead."""
    d = col(doc)
    nested = (F.try_variant_get(d, path, "map<string,variant>").isNotNull()
              | F.try_variant_get(d, path, "array<variant>").isNotNull())
    text = F.try_variant_get(d, path, "string")
    if fields is not None:
        kind = F.schema_of_variant(F.try_variant_get(d, path, "variant"))
        spelled = F.try_variant_get(F.try_parse_json(spelled_numbers(fields)), path, "string")
        text = F.when(kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | (text == "0"),
                      spelled).otherwise(text)
    return F.when(~nested, text)


def area_variants(doc) -> Column:
    """Areas of a parsed document: the elements of ``areaDetails`` if it is an array, or
    its member values if it is an object (members in key order, which sums do not
    depend on); null otherwise."""
    d = col(doc)
    return F.coalesce(F.try_variant_get(d, "$.areaDetails", "array<variant>"),
                      F.map_values(F.try_variant_get(d, "$.areaDetails", "map<string,variant>")))


def _kind(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def area_texts(fields) -> Column:
    """The JSON text of each area, its numbers in quotes: array elements, or object member
    values in document order; null when the document is invalid or has neither shape."""
    doc = F.when(parse_document(fields).isNotNull(), spelled_numbers(fields))
    kind = _kind(parse_document(fields), "$.areaDetails")
    details = F.from_json(doc, _TOP_SCHEMA)["areaDetails"]
    as_array = F.from_json(details, T.ArrayType(T.StringType()))
    as_object = F.map_values(F.from_json(details, T.MapType(T.StringType(), T.StringType())))
    return (F.when(kind.startswith("ARRAY"), as_array)
            .when(kind.startswith("OBJECT"), as_object))


def parse_area(text) -> Column:
    """One area's JSON text to a struct of its six values as text (null for a
    missing key; a non-object area gives null)."""
    return F.from_json(col(text), AREA_SCHEMA)


def area_value_text(area_text, key: str) -> Column:
    """Value of ``key`` in one area as text: a string unquoted, a number or boolean as
    its JSON text, null when missing, JSON null, an object or an array."""
    v = F.try_parse_json(col(area_text))
    kind = _kind(v, f"$.{key}")
    raw = parse_area(area_text)[key]
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), raw)
