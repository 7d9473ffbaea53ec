"""A plain-Python statement of how one collector response is classified, used to check the
Spark expressions row by row.  It follows the same rules the library documents."""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

_SIGNED_INT = re.compile(r"^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$")
_MIN, _MAX = -(2**63), 2**63 - 1


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _count(c):
    """(is the number -1, value, readable)."""
    if c is None:
        return False, None, True
    if isinstance(c, bool):
        return False, None, False
    if isinstance(c, int):
        return c == -1, c if _MIN <= c <= _MAX else None, _MIN <= c <= _MAX
    if isinstance(c, float):
        if math.isinf(c) or math.isnan(c):
            return False, None, False
        r = int(Decimal(repr(c)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        ok = _MIN <= r <= _MAX
        return c == -1.0, r if ok else None, ok
    if isinstance(c, Decimal):
        if not c.is_finite() or abs(c) > _MAX + 1:
            return c == -1, None, False
        r = int(c.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        ok = _MIN <= r <= _MAX
        return c == -1, r if ok else None, ok
    if isinstance(c, str) and _SIGNED_INT.match(c):
        r = int(c.strip(" \t\n\r\f\v"))
        ok = _MIN <= r <= _MAX
        return False, r if ok else None, ok
    return False, None, False


def classify(http_status, body, fallback=False):
    """(outcome, follower_count, profile_pic_url, full_name, biography, count_key)."""
    none = (None, None, None, None, None)
    if http_status != 200:
        return ("http_error", *none)
    if body is None:
        return ("bad_json", *none)
    try:
        doc = json.loads(body, parse_float=Decimal, parse_constant=lambda _: (_ for _ in ()).throw(ValueError()))
    except (ValueError, RecursionError):
        return ("bad_json", *none)
    try:
        user = doc["results"][0]["content"]["data"]["user"]
    except (KeyError, IndexError, TypeError):
        user = None
    if not isinstance(user, dict):
        return ("no_user", *none)
    key = None
    c_present, c = False, None
    efb = user.get("edge_followed_by", None) if "edge_followed_by" in user else None
    if "edge_followed_by" in user:
        if isinstance(efb, dict) and "count" in efb:
            c_present, c, key = True, efb["count"], "edge_followed_by"
    elif fallback:
        for k, v in user.items():
            if "follow" in k.lower() and isinstance(v, dict) and "count" in v:
                c_present, c, key = True, v["count"], k
    minus_one, value, readable = _count(c) if c_present else (False, None, True)
    if not c_present or minus_one:
        return ("no_count", None, None, None, None, key)
    full_name = _text(user["full_name"]) if "full_name" in user else ""
    if not readable or (full_name is not None and len(full_name) > 255):
        return ("bad_value", None, None, None, None, key)
    if "profile_pic_url_hd" in user:
        pic = _text(user["profile_pic_url_hd"])
    elif "profile_pic_url" in user:
        pic = _text(user["profile_pic_url"])
    else:
        pic = ""
    bio = _text(user["biography"]) if "biography" in user else ""
    return ("ok", value, pic, full_name, bio, key)
