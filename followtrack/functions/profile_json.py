"""Classification of collector responses and extraction of the four profile fields.

A response body is a nested JSON document.  The profile lives at
``results[0].content.data.user``; only the first result counts.  The body is parsed once
into a VARIANT, and every later test reads that value, so missing keys and keys holding
JSON null stay apart: a key that is present wins even when its value is null or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.functions.json_value import with_json

USER_PATH = "$.results[0].content.data.user"

# The keys of the user object the service reads.
_USER_STRUCT = (
    "struct<edge_followed_by variant, profile_pic_url_hd variant, profile_pic_url variant, "
    "full_name variant, biography variant, username variant>"
)

_USER_TEXT = "results array<struct<content struct<data struct<user string>>>>"

# Outcomes, in the order in which they are tested: the first that applies wins.
OUTCOMES = ["http_error", "bad_json", "no_user", "no_count", "bad_value", "ok"]

_INT_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_SIGNED_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _text(v: Column) -> Column:
    """A JSON value as text: strings as they are, other values as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def _present_or(v: Column, default: str) -> Column:
    return F.when(v.isNotNull(), _text(v)).otherwise(F.lit(default))


def _count_holder(v: Column) -> Column:
    """The ``count`` key of an object value; NULL when the value is not an object or has none."""
    return F.try_variant_get(v, "$", "struct<count variant>").getField("count")


def _count_reading(c: Column, kind: Column):
    """(is the number -1, integer value or NULL, readable) for a count value ``c`` whose
    VARIANT type name is ``kind``."""
    is_int = kind.rlike(_INT_TYPES)
    is_dec = kind.startswith("DECIMAL")
    is_dbl = kind.isin("DOUBLE", "FLOAT")
    is_str = kind == "STRING"
    as_int = F.try_variant_get(c, "$", "bigint")
    as_dec = F.try_variant_get(c, "$", "decimal(38,18)")
    as_dbl = F.try_variant_get(c, "$", "double")
    minus_one = (
        (is_int & (as_int == -1)) | (is_dec & (as_dec == -1)) | (is_dbl & (as_dbl == -1.0))
    )
    text = F.try_variant_get(c, "$", "string")
    value = (
        F.when(is_int, as_int)
        # Decimal to scale 0 rounds half away from zero; an overflow gives NULL.
        .when(is_dec, F.try_variant_get(c, "$", "decimal(38,0)").try_cast("bigint"))
        # A cast would clip numbers from 2^63 on to the largest bigint.
        .when(is_dbl & (F.abs(as_dbl) < 2.0**63), F.round(as_dbl).try_cast("bigint"))
        .when(
            is_str & text.rlike(_SIGNED_INT_TEXT),
            F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("bigint"),
        )
    )
    readable = (kind == "VOID") | value.isNotNull()
    return minus_one, value, readable


def _fallback_count(doc: Column, body: Column):
    """Last key of the user object, in document order, whose name contains 'follow' (any
    case) and whose value is an object with key ``count``: (key, count value).  VARIANT
    objects keep their keys sorted, so the order comes from the raw text, of the last object
    where ``user`` is repeated."""
    results = F.from_json(body, _USER_TEXT).getField("results")
    last = F.get(results, 0).getField("content").getField("data").getField("user")
    user_text = F.coalesce(last, F.get_json_object(body, USER_PATH))
    keys = F.array_distinct(F.json_object_keys(user_text))
    user_map = F.try_variant_get(doc, USER_PATH, "map<string,variant>")
    candidates = F.filter(
        keys,
        lambda k: F.lower(k).contains("follow")
        & _count_holder(F.try_element_at(user_map, k)).isNotNull(),
    )
    key = F.try_element_at(candidates, F.lit(-1))
    return key, _count_holder(F.try_element_at(user_map, key))


def classify_responses(responses: DataFrame, follow_key_fallback: bool = False) -> DataFrame:
    """One row per input row: the response's outcome and, for ``ok``, the profile fields.

    Columns: request_id, sweep_id, username, http_status, fetched_at, outcome,
    follower_count, profile_pic_url, full_name, biography, body_username and, with the
    fallback, count_key.  Narrow: no shuffle, one JSON parse per body.
    """
    passthrough = ["request_id", "sweep_id", "username", "http_status", "fetched_at"]
    carried = passthrough + (["body"] if follow_key_fallback else [])
    parsed = with_json(responses, "body", "doc", *carried)
    doc = F.col("doc")
    u = F.try_variant_get(doc, USER_PATH, _USER_STRUCT)
    with_user = parsed.select(*carried, "doc", F.explode(F.array(u)).alias("u"))

    u = F.col("u")
    efb = u.getField("edge_followed_by")
    usual = _count_holder(efb)
    if follow_key_fallback:
        fb_key, fb_count = _fallback_count(doc, F.col("body"))
        needed = efb.isNull() & u.isNotNull()
        fb_key, fb_count = F.when(needed, fb_key), F.when(needed, fb_count)
        count = F.when(efb.isNotNull(), usual).otherwise(fb_count)
        count_key = (
            F.when(efb.isNotNull() & usual.isNotNull(), F.lit("edge_followed_by"))
            .when(efb.isNull() & fb_count.isNotNull(), fb_key)
        )
    else:
        count = usual
        count_key = None
    # The count and its type are read once per row; the tests below reuse the columns.
    extra = [count_key.alias("_count_key")] if count_key is not None else []
    with_count = with_user.select(
        *passthrough, "doc", "u", count.alias("_count"),
        F.schema_of_variant(count).alias("_count_kind"), *extra,
    )
    count = F.col("_count")
    count_key = F.col("_count_key") if extra else None
    minus_one, value, readable = _count_reading(count, F.col("_count_kind"))
    full_name = _present_or(u.getField("full_name"), "")
    too_long = F.length(full_name) > schemas.FULL_NAME_MAX

    outcome = (
        F.when(~F.col("http_status").eqNullSafe(200), F.lit("http_error"))
        .when(doc.isNull(), F.lit("bad_json"))
        .when(u.isNull(), F.lit("no_user"))
        .when(count.isNull() | F.coalesce(minus_one, F.lit(False)), F.lit("no_count"))
        .when(~F.coalesce(readable, F.lit(False)) | F.coalesce(too_long, F.lit(False)),
              F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    pic = (
        F.when(u.getField("profile_pic_url_hd").isNotNull(), _text(u.getField("profile_pic_url_hd")))
        .when(u.getField("profile_pic_url").isNotNull(), _text(u.getField("profile_pic_url")))
        .otherwise(F.lit(""))
    )
    name_v = u.getField("username")
    body_username = F.when(F.schema_of_variant(name_v) == "STRING", _text(name_v))
    fields = [
        outcome.alias("outcome"),
        value.alias("follower_count"),
        pic.alias("profile_pic_url"),
        full_name.alias("full_name"),
        _present_or(u.getField("biography"), "").alias("biography"),
        body_username.alias("body_username"),
    ]
    if count_key is not None:
        fields.append(count_key.alias("count_key"))
    staged = with_count.select(*passthrough, F.explode(F.array(F.struct(*fields))).alias("r"))
    ok = F.col("r.outcome") == "ok"
    out = [*passthrough, F.col("r.outcome").alias("outcome")]
    out += [F.when(ok, F.col(f"r.{c}")).alias(c) for c in schemas.PROFILE_FIELDS]
    out.append(F.col("r.body_username").alias("body_username"))
    if count_key is not None:
        out.append(
            F.when(~F.col("r.outcome").isin("http_error", "bad_json", "no_user"),
                   F.col("r.count_key")).alias("count_key")
        )
    return staged.select(*out)
