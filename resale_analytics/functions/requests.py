"""Validation of scoring requests sent as JSON bodies.

Bodies are parsed with Spark's VARIANT type (``try_parse_json``), which keeps
each value's JSON type, so a number sent as a numeric string can be told apart
from one sent as a number, and malformed bodies become null instead of failing
the job. Every rule is a Column expression.

Rules: condition, model, storage_gb and carrier_status are required and must be
in their vocabularies (exact, case-sensitive). When present,
seller_feedback_pct lies in [0, 100], product_stars in [0, 5],
battery_health_pct in [50, 100], and the two counts are whole and >= 0. A
number given as a numeric string counts as that number; other strings fail.
An explicit null equals an omitted field. Defaults: location 'Canada',
product_ratings_count 0, sealed 0 (true gives 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import vocab

NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REQUIRED_TEXT = {
    "condition": vocab.CONDITIONS,
    "model": vocab.MODELS,
    "carrier_status": vocab.CARRIER_STATUSES,
}
RANGES = {
    "seller_feedback_pct": (0.0, 100.0),
    "product_stars": (0.0, 5.0),
    "battery_health_pct": (50.0, 100.0),
}
COUNTS = ["seller_feedback_count", "product_ratings_count"]


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    """JSON type of the field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID, OBJECT.., null if absent."""
    return F.schema_of_variant(_field(v, name))


def _present(v: Column, name: str) -> Column:
    k = _kind(v, name)
    return k.isNotNull() & (k != "VOID")


def _text(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_kind(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _number(v: Column, name: str) -> Column:
    """The field as a double when it is a JSON number or a numeric string, else null."""
    k = _kind(v, name)
    is_num = k.startswith("BIGINT") | k.startswith("DECIMAL") | k.startswith("DOUBLE") | \
        k.startswith("INT") | k.startswith("FLOAT") | k.startswith("SMALLINT") | k.startswith("TINYINT")
    s = F.trim(F.try_variant_get(v, f"$.{name}", "string"))
    from_text = F.when((k == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast("double"))
    return F.when(is_num, F.try_variant_get(v, f"$.{name}", "double")).otherwise(from_text)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not one valid JSON value.

    The parser ignores what follows a complete value. So the body is parsed as
    the first of two items in a list, and the second, its own digest, must be there.
    """
    digest = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == digest
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def validated(v: Column) -> dict[str, Column]:
    """Columns ``valid``, ``errors`` and the 11 features (null when invalid) of a parsed body.

    ``v`` is the body already parsed by ``parse_body`` into its own column, so
    each request's JSON is parsed once however many fields are read from it.
    """
    obj = is_object(v)
    checks: dict[str, Column] = {}
    for name, allowed in REQUIRED_TEXT.items():
        checks[name] = ~F.coalesce(_text(v, name).isin(list(allowed)), F.lit(False))
    storage = _number(v, "storage_gb")
    checks["storage_gb"] = ~F.coalesce(storage.isin([float(s) for s in vocab.STORAGES]), F.lit(False))
    for name, (lo, hi) in RANGES.items():
        x = _number(v, name)
        checks[name] = _present(v, name) & ~F.coalesce(x.between(lo, hi), F.lit(False))
    for name in COUNTS:
        x = _number(v, name)
        ok = (x >= 0) & (x == F.floor(x))
        checks[name] = _present(v, name) & ~F.coalesce(ok, F.lit(False))
    field_errors = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in sorted(checks)]))
    errors = F.when(obj, field_errors).otherwise(F.array(F.lit("body")))
    valid = F.size(errors) == 0

    location = F.try_variant_get(v, "$.location", "string")
    sealed_true = F.coalesce(F.try_variant_get(v, "$.sealed", "boolean") & (_kind(v, "sealed") == "BOOLEAN"),
                             F.lit(False))
    features = {
        "condition": _text(v, "condition"),
        "location": F.coalesce(location, F.lit(vocab.DEFAULT_LOCATION)),
        "model": _text(v, "model"),
        "carrier_status": _text(v, "carrier_status"),
        "storage_gb": storage,
        "seller_feedback_pct": _number(v, "seller_feedback_pct"),
        "seller_feedback_count": _number(v, "seller_feedback_count"),
        "product_stars": _number(v, "product_stars"),
        "product_ratings_count": F.coalesce(_number(v, "product_ratings_count"), F.lit(0.0)),
        "sealed": F.when(sealed_true, F.lit(1.0)).otherwise(F.lit(0.0)),
        "battery_health_pct": _number(v, "battery_health_pct"),
    }
    out = {"valid": valid, "errors": errors}
    for name, col in features.items():
        out[name] = F.when(valid, col)
    return out


FEATURE_ORDER = ["condition", "location", "model", "carrier_status", "storage_gb",
                 "seller_feedback_pct", "seller_feedback_count", "product_stars",
                 "product_ratings_count", "sealed", "battery_health_pct"]
