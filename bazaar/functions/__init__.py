"""Column expressions shared by the jobs; all are built-in Spark functions (no Python UDFs)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-shipping threshold and flat fee in won.
FREE_SHIPPING_THRESHOLD = 19800
SHIPPING_FEE = 2500

# Text of the shop's headings and labels.
RECOMMEND_SUFFIX = "를 위한 추천 상품"  # "<name> recommended products"
HELPED_SUFFIX = "명에게 도움됐습니다."  # "helped <n> people"
DAY_AFTER_TOMORROW = "모레"  # "the day after tomorrow"
TOMORROW = "내일"  # "tomorrow"
ARRIVAL_SUFFIX = " 도착 예정"  # " due to arrive"
ARRIVAL_SUFFIX_TIGHT = "도착예정"  # "due to arrive", written without spaces in the order history

# Input patterns: an e-mail address, a Korean name of 2-4 Hangul syllables, a phone number.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"
HANGUL_NAME_PATTERN = r"^[가-힣]{2,4}\z"
PHONE_PATTERN = r"^[0-9]{3}-[0-9]{3,4}-[0-9]{4}\z"
# Password rules: an ASCII letter, a digit, one of these symbols, at least 8 characters,
# and no three equal word characters in a row.
PASSWORD_SYMBOLS = "!@#$%^*+=-"
PASSWORD_MIN_LENGTH = 8
REPEATED_CHAR_PATTERN = r"([A-Za-z0-9_])\1\1"

# Category whose products a buyer of each category is shown; others get no recommendation.
RECOMMENDED_CATEGORY = {1: 1, 2: 2, 3: 3, 4: 3}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(total: str | Column, count: str | Column, places: int = 4) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, exactly.

    Integer arithmetic avoids the representation errors of rounding a double; NULL when
    ``count`` is 0 or NULL.
    """
    t, c = col(total), col(count)
    scale = 10 ** places
    numerator = F.abs(t) * (2 * scale) + c
    return F.when(c > 0, F.signum(t) * int_div(numerator, c * 2) / float(scale))


def int_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for non-negative long ``a`` and positive long ``b``, as a long."""
    return F.round((a - F.pmod(a, b)) / b).cast("long")


def shipping(total: str | Column) -> tuple[Column, Column]:
    """``(free_shipping, payable)`` for a total: free above the threshold, fee below, NULL at it."""
    t = col(total)
    free = F.when(t > FREE_SHIPPING_THRESHOLD, F.lit(True)).when(t < FREE_SHIPPING_THRESHOLD, F.lit(False))
    payable = F.when(t > FREE_SHIPPING_THRESHOLD, t).when(t < FREE_SHIPPING_THRESHOLD, t + SHIPPING_FEE)
    return free.cast("boolean"), payable.cast("long")


def as_timestamp(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(value)


def timestamp_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A wall-clock time as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def arrival_date(ts: str | Column | _dt.datetime, days: int = 2) -> Column:
    """Calendar date ``days`` after a timestamp column or a fixed run time."""
    base = timestamp_literal(ts) if isinstance(ts, (_dt.datetime, _dt.date)) else col(ts)
    return F.date_add(F.to_date(base), days)


def arrival_label(date: Column, prefix: str = "", suffix: str = ARRIVAL_SUFFIX) -> Column:
    """``<prefix><month>/<day><suffix>`` without leading zeros, e.g. ``모레 12/2 도착 예정``."""
    return F.concat(
        F.lit(prefix), F.month(date).cast("string"), F.lit("/"), F.dayofmonth(date).cast("string"), F.lit(suffix)
    )


def heading(user_name: str | Column) -> Column:
    """Recommendation heading for a user; NULL name gives NULL."""
    return F.concat(col(user_name), F.lit(RECOMMEND_SUFFIX))


def likes_label(like_count: str | Column) -> Column:
    return F.concat(col(like_count).cast("string"), F.lit(HELPED_SUFFIX))


def first_color(colors: str | Column, color_id: str | Column) -> Column:
    """Name of the first entry of a product's colour list with ``color_id``; NULL if none."""
    match = F.filter(col(colors), lambda e: e["color_id"] == col(color_id))
    return F.get(match, 0)["color"]


def first_size(sizes: str | Column, size_id: str | Column) -> Column:
    match = F.filter(col(sizes), lambda e: e["size_id"] == col(size_id))
    return F.get(match, 0)["size"]


def lists_id(entries: str | Column, field: str, value: str | Column) -> Column:
    """True when the option list holds an entry whose ``field`` equals ``value`` (False for NULLs)."""
    return F.coalesce(F.exists(col(entries), lambda e: e[field] == col(value)), F.lit(False))


def matches(value: str | Column, pattern: str) -> Column:
    """Regex match that is False (not NULL) for a NULL value."""
    return F.coalesce(col(value).rlike(pattern), F.lit(False))


def strong_password(pw: str | Column) -> Column:
    p = col(pw)
    symbol_class = "[" + "".join("\\" + ch if ch in "^-" else ch for ch in PASSWORD_SYMBOLS) + "]"
    return F.coalesce(
        p.rlike("[A-Za-z]") & p.rlike("[0-9]") & p.rlike(symbol_class) & (F.length(p) >= PASSWORD_MIN_LENGTH),
        F.lit(False),
    )


def password_digest(pw: str | Column) -> Column:
    """Lowercase hex SHA-512 of the UTF-8 text."""
    return F.sha2(col(pw), 512)


def email_key(email: str | Column) -> Column:
    """E-mail compared ignoring case and trailing spaces (leading spaces count)."""
    return F.rtrim(F.lower(col(email)))


def empty(value: str | Column) -> Column:
    """NULL or the empty string."""
    v = col(value)
    return v.isNull() | (v == F.lit(""))


def classify(rules: list[tuple[Column, str]], otherwise: str | Column = "ok") -> Column:
    """First failing rule names the outcome; each rule is ``(fails, status)``."""
    expr = None
    for fails, status in rules:
        cond = F.coalesce(fails, F.lit(True))
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    other = F.lit(otherwise) if isinstance(otherwise, str) else otherwise
    return other if expr is None else expr.otherwise(other)
