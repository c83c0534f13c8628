"""Per-document helpers for JSON catalogue documents: strict-mapping validation
with value conversion, and the typed field paths of a document.

These are small pure-Python routines applied to one document at a time; the
Spark jobs call them through Arrow-batched pandas UDFs and do all pairing,
ordering and aggregation themselves.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

# The strict catalogue mapping: top-level fields, and the fields of a review.
CATALOG_FIELDS = ["product_id", "name", "description", "price", "category", "created_at", "reviews"]
REVIEW_FIELDS = ["user", "rating", "comment"]
TEXT_FIELDS = ["product_id", "name", "description", "category"]

_NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
_INTEGER = re.compile(r"[+-]?\d+")
_DATE = re.compile(r"(\d{4})-(\d{2})-(\d{2})")
_DATE_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:?\d{2})?")


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text: str | None) -> dict | None:
    """The JSON object in ``text``, or None when it is not valid JSON or not an object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def document_of(op: str | None, text: str | None) -> dict | None:
    """The document a request line carries: the object itself, or for an update the object under ``doc``."""
    obj = parse_object(text)
    if obj is None:
        return None
    if op == "update":
        doc = obj.get("doc")
        return doc if isinstance(doc, dict) else None
    return obj


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def to_price(v) -> Decimal | None:
    """A number or numeric text, rounded half up to 2 places; raises ValueError otherwise."""
    if _is_int(v) or (isinstance(v, float) and math.isfinite(v)):
        d = Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    elif isinstance(v, str) and _NUMBER.fullmatch(v.strip()):
        d = Decimal(v.strip())
    else:
        raise ValueError("price")
    try:
        out = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation as e:
        raise ValueError("price") from e
    if abs(out) >= Decimal(10) ** 16:
        raise ValueError("price")
    return out


def to_rating(v) -> int:
    """An integer or integer text within 32 bits; raises ValueError otherwise."""
    if _is_int(v):
        n = v
    elif isinstance(v, str) and _INTEGER.fullmatch(v.strip()):
        n = int(v.strip())
    else:
        raise ValueError("rating")
    if not -(2 ** 31) <= n < 2 ** 31:
        raise ValueError("rating")
    return n


def to_timestamp(v) -> dt.datetime:
    """ISO date or date-time text, or integer epoch milliseconds, as a UTC time; raises ValueError otherwise."""
    if _is_int(v):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
    if not isinstance(v, str):
        raise ValueError("created_at")
    s = v.strip()
    m = _DATE.fullmatch(s)
    if m:
        return dt.datetime(int(m[1]), int(m[2]), int(m[3]))
    m = _DATE_TIME.fullmatch(s)
    if not m:
        raise ValueError("created_at")
    frac = (m[7] or "").ljust(6, "0")[:6]
    t = dt.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6] or 0), int(frac or 0))
    zone = m[8]
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return t


def check_document(doc: dict | None) -> tuple[str | None, str | None, dict | None]:
    """Validate one document against the strict mapping.

    Returns ``(reason, field, values)``: reason is None for an accepted
    document (values then holds the converted fields present in it),
    ``bad_json``, ``unknown_field`` or ``bad_type``; field is the
    lexicographically smallest offending dotted path.
    """
    if doc is None:
        return "bad_json", None, None
    unknown = [k for k in doc if k not in CATALOG_FIELDS]
    bad: list[str] = []
    values: dict = {}
    for k in TEXT_FIELDS:
        if k in doc:
            if doc[k] is None or isinstance(doc[k], str):
                values[k] = doc[k]
            else:
                bad.append(k)
    for k, conv in (("price", to_price), ("created_at", to_timestamp)):
        if k in doc:
            if doc[k] is None:
                values[k] = None
            else:
                try:
                    values[k] = conv(doc[k])
                except (ValueError, OverflowError):
                    bad.append(k)
    if "reviews" in doc:
        revs = doc["reviews"]
        if revs is None:
            values["reviews"] = None
        elif not isinstance(revs, list):
            bad.append("reviews")
        else:
            out = []
            for r in revs:
                if r is None:
                    out.append(None)
                    continue
                if not isinstance(r, dict):
                    bad.append("reviews")
                    continue
                unknown += [f"reviews.{k}" for k in r if k not in REVIEW_FIELDS]
                item = {}
                for k in ("user", "comment"):
                    v = r.get(k)
                    if v is None or isinstance(v, str):
                        item[k] = v
                    else:
                        bad.append(f"reviews.{k}")
                v = r.get("rating")
                try:
                    item["rating"] = None if v is None else to_rating(v)
                except ValueError:
                    bad.append("reviews.rating")
                out.append(item)
            values["reviews"] = out
    if unknown:
        return "unknown_field", min(unknown), None
    if bad:
        return "bad_type", min(bad), None
    return None, None, values


def value_type(v) -> str | None:
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return None


def field_paths(doc: dict) -> list[tuple[str, str]]:
    """``(dotted path, type)`` of every non-null value in document order; arrays are transparent."""
    out: list[tuple[str, str]] = []

    def walk(v, path: str) -> None:
        if v is None:
            return
        if isinstance(v, list):
            for x in v:
                walk(x, path)
            return
        if path:
            out.append((path, value_type(v)))
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, f"{path}.{k}" if path else k)

    walk(doc, "")
    return out


# ---------------------------------------------------------------------------
# Arrow-batched wrappers
# ---------------------------------------------------------------------------

REVIEW_TYPE = StructType([StructField("user", StringType()), StructField("rating", IntegerType()),
                          StructField("comment", StringType())])

CHECK_SCHEMA = StructType([
    StructField("reason", StringType()), StructField("field", StringType()),
    StructField("present", ArrayType(StringType())), StructField("product_id", StringType()),
    StructField("name", StringType()), StructField("description", StringType()),
    StructField("price", StringType()), StructField("category", StringType()),
    StructField("created_at", TimestampType()), StructField("reviews", ArrayType(REVIEW_TYPE)),
])

PATHS_TYPE = ArrayType(StructType([StructField("path", StringType()), StructField("type", StringType())]))


@pandas_udf(CHECK_SCHEMA)
def check_documents(op: pd.Series, text: pd.Series) -> pd.DataFrame:
    """Validate and convert a batch of request documents (see ``check_document``)."""
    cols = ["reason", "field", "present", *CATALOG_FIELDS]
    out: dict[str, list] = {c: [] for c in cols}
    for o, t in zip(op, text):
        reason, field, values = check_document(document_of(o, t))
        out["reason"].append(reason)
        out["field"].append(field)
        out["present"].append(None if values is None else sorted(values))
        for k in CATALOG_FIELDS:
            v = None if values is None else values.get(k)
            out[k].append(str(v) if k == "price" and v is not None else v)
    frame = pd.DataFrame({c: pd.Series(v, dtype="object") for c, v in out.items()})
    frame["created_at"] = pd.Series(out["created_at"], dtype="datetime64[us]")  # covers all years that a date can have
    return frame


@pandas_udf(PATHS_TYPE)
def document_field_paths(op: pd.Series, text: pd.Series) -> pd.Series:
    """Typed field paths of each request document; null when the line carries no JSON object."""
    out = []
    for o, t in zip(op, text):
        doc = document_of(o, t)
        out.append(None if doc is None else [{"path": p, "type": ty} for p, ty in field_paths(doc)])
    return pd.Series(out)
