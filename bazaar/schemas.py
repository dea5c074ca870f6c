"""Declared schemas of the shop's state snapshots and of the raw request log.

Every table is read with its declared schema, so a file that drifts from it fails at
read time instead of being coerced silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINE = (("user_id", L), ("product_id", L), ("color_id", L), ("size_id", L))

COLOR_ENTRY = _struct(("option_color_id", L), ("color_id", L), ("color", S), ("color_url", S))
SIZE_ENTRY = _struct(("option_size_id", L), ("size_id", L), ("size", S))

STATE_SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(
        ("product_id", L), ("product_name", S), ("image_url", S), ("detail_url", S),
        ("price", L), ("category", I), ("option_level", I), ("is_exclusive", B),
        ("review_count", L), ("click_count", L), ("is_wished", B),
        ("colors", T.ArrayType(COLOR_ENTRY, True)), ("sizes", T.ArrayType(SIZE_ENTRY, True)),
    ),
    "search_terms": _struct(("term", S), ("first_user_id", L), ("search_count", L), ("created_at", TS)),
    "shop_users": _struct(("user_id", L), ("email", S), ("password_hash", S), ("user_name", S), ("phone", S)),
    "reviews": _struct(
        ("review_id", L), ("user_id", L), ("product_id", L), ("contents", S), ("score", I),
        ("like_count", L), ("created_at", TS),
    ),
    "review_likes": _struct(("user_id", L), ("review_id", L), ("product_id", L)),
    "product_clicks": _struct(("user_id", L), ("product_id", L)),
    "cart_lines": _struct(*LINE, ("quantity", L), ("amount", L), ("is_checked", B)),
    "payments": _struct(("payment_id", L), *LINE, ("quantity", L), ("amount", L)),
    "order_lines": _struct(
        ("order_id", L), *LINE, ("quantity", L), ("amount", L), ("is_paid", B), ("is_deleted", B),
        ("created_at", TS),
    ),
    "cancelled_orders": _struct(("order_id", L), *LINE, ("quantity", L), ("amount", L)),
    "wishes": _struct(*LINE),
    "addresses": _struct(
        ("user_id", L), ("address_no", L), ("recipient", S), ("address", S), ("recipient_phone", S),
        ("request_note", S), ("is_default", B), ("created_at", TS),
    ),
    "coupons": _struct(("user_id", L), ("coupon_name", S), ("coupon_number", S)),
}

REQUESTS = _struct(
    ("seq", L), ("ts", TS), ("kind", S), ("user_id", L), ("product_id", L), ("color_id", L),
    ("size_id", L), ("quantity", L), ("mode", I), ("is_paid", B), ("wished", B), ("review_id", L),
    ("score", I), ("contents", S), ("term", S), ("email", S), ("password", S), ("user_name", S),
    ("phone", S), ("recipient", S), ("address", S), ("recipient_phone", S), ("request_note", S),
    ("address_no", L), ("make_default", B), ("coupon_name", S), ("coupon_number", S),
)

# The request kinds the shop understands, compared exactly (case and spaces count).
KNOWN_KINDS = (
    "click", "search", "cart_add", "cart_check", "cart_delete", "checkout", "buy_now",
    "payment_cancel", "payment_confirm", "review_post", "review_delete", "review_like",
    "order_cancel", "wish_toggle", "wish_move", "wish_delete", "address_add", "address_update",
    "address_delete", "address_default", "coupon_post", "signup", "login",
)

# Natural key of every state table; NULL key parts compare equal.
STATE_KEYS: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "search_terms": ("term",),
    "shop_users": ("user_id",),
    "reviews": ("review_id",),
    "product_clicks": ("user_id", "product_id"),
    "cart_lines": ("user_id", "product_id", "color_id", "size_id"),
    "payments": ("payment_id",),
    "order_lines": ("order_id",),
    "cancelled_orders": ("order_id",),
    "wishes": ("user_id", "product_id"),
    "addresses": ("user_id", "address_no"),
}

SCHEMAS: dict[str, T.StructType] = {**STATE_SCHEMAS, "requests": REQUESTS}
