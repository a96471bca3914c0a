"""Declared schemas of the shop's source tables and of the member profile.

Every reader binds its input to these types instead of inferring them, so a
changed upstream file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEMBER = _struct(
    ("id", _L), ("name", _S), ("password", _S), ("sex", _S), ("phone", _S),
    ("address_default_id", _L), ("member_channel", _I), ("mp_open_id", _S),
    ("status", _I), ("create_time", _TS), ("update_time", _TS),
)
SALES_ORDER = _struct(
    ("order_id", _L), ("member_id", _L), ("origin_price", _MONEY), ("pay_price", _MONEY),
    ("shop_id", _L), ("shop_name", _S), ("order_status", _I),
    ("create_time", _TS), ("update_time", _TS),
)
ORDER_ITEM = _struct(
    ("id", _L), ("order_id", _L), ("commodity_id", _L), ("commodity_name", _S),
    ("commodity_num", _I), ("commodity_price", _MONEY), ("create_time", _TS), ("update_time", _TS),
)
COMMODITY = _struct(
    ("id", _L), ("commodity_name", _S), ("commodity_price", _MONEY), ("commodity_cate_one", _I),
    ("commodity_cate_two", _I), ("create_user_id", _L), ("status", _I),
    ("create_time", _TS), ("update_time", _TS),
)
COUPON = _struct(
    ("id", _L), ("coupon_name", _S), ("coupon_price", _MONEY), ("create_user_id", _L),
    ("create_time", _TS), ("update_time", _TS),
)
COUPON_CLAIM = _struct(
    ("id", _L), ("coupon_id", _L), ("member_id", _L), ("coupon_channel", _I),
    ("create_time", _TS), ("update_time", _TS),
)
DELIVERY = _struct(
    ("id", _L), ("delivery_no", _S), ("order_id", _L), ("shop_id", _L), ("postman", _L),
    ("pick_time", _TS), ("arrive_time", _TS), ("member_id", _L), ("member_addr_id", _L),
)
FEEDBACK = _struct(
    ("id", _L), ("member_id", _L), ("create_user_id", _L), ("feedback_content", _S),
    ("feedback_type", _I),
)
BEHAVIOR = _struct(
    ("event_id", _L), ("member_id", _L), ("stage", _S), ("event_time", _TS),
    ("client_time", _S), ("received_at", _TS),
)
COUPON_ORDER = _struct(
    ("id", _L), ("coupon_id", _L), ("member_id", _L), ("order_id", _L), ("create_time", _TS),
)
SHOP_ORDER = _struct(
    ("id", _L), ("shop_id", _L), ("order_id", _L), ("start_time", _TS), ("done_time", _TS),
)
SHOP = _struct(
    ("id", _L), ("shop_name", _S), ("city_id", _L), ("city_name", _S), ("area_id", _L), ("area_name", _S),
    ("charge_user", _S), ("create_time", _TS), ("update_time", _TS),
)
MEMBER_ADDR = _struct(
    ("id", _L), ("member_id", _L), ("contact_person", _S), ("contact_phone", _S), ("address", _S),
    ("create_time", _TS), ("update_time", _TS),
)
SEARCH_LOG = _struct(("log_day", T.DateType()), ("line", _S))

SOURCE_TABLES: dict[str, T.StructType] = {
    "member": MEMBER,
    "sales_order": SALES_ORDER,
    "order_item": ORDER_ITEM,
    "commodity": COMMODITY,
    "coupon": COUPON,
    "coupon_claim": COUPON_CLAIM,
    "delivery": DELIVERY,
    "feedback": FEEDBACK,
    "behavior": BEHAVIOR,
    "search_log": SEARCH_LOG,
    "coupon_order": COUPON_ORDER,
    "shop_order": SHOP_ORDER,
    "shop": SHOP,
    "member_addr": MEMBER_ADDR,
}

# Tables that the nightly snapshot copies.
SNAPSHOT_TABLES = ("member", "sales_order", "order_item", "commodity", "coupon", "coupon_claim", "delivery", "feedback",
                   "behavior", "search_log")

# The wide member profile, one row per member row.
PROFILE = _struct(
    ("member_id", _L), ("phone", _S), ("sex", _S), ("channel", _I), ("sub_open_id", _S),
    ("address", _L), ("reg_time", T.DateType()), ("order_count", _L),
    ("order_time", T.DateType()), ("order_money", T.DecimalType(20, 2)),
    ("fav_goods", T.ArrayType(_L)), ("free_coupon_time", T.DateType()),
    ("coupon_times", T.ArrayType(T.DateType())), ("charge_money", T.DecimalType(24, 6)),
    ("over_time", _L), ("feedback", _I),
)

# Profile columns under the camelCase names the tag requests of the web page use.
CAMEL_NAMES: dict[str, str] = {
    "memberId": "member_id", "phone": "phone", "sex": "sex", "channel": "channel",
    "subOpenId": "sub_open_id", "address": "address", "regTime": "reg_time",
    "orderCount": "order_count", "orderTime": "order_time", "orderMoney": "order_money",
    "favGoods": "fav_goods", "freeCouponTime": "free_coupon_time",
    "couponTimes": "coupon_times", "chargeMoney": "charge_money", "overTime": "over_time",
    "feedback": "feedback",
}

# Business codes.
FREE_COUPON_ID = 1          # the free-first-order coupon
COMPLETED = 2               # order_status of a completed order
CHANNEL_BOUGHT = 1          # coupon_channel: bought by the member (a top-up)
CHANNEL_ISSUED = 2          # coupon_channel: issued by the company
GUEST_MEMBER_ID = 1         # shared walk-in account, a heavy hitter in every fact table
