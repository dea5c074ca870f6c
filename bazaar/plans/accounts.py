"""Account, profile, coupon and address jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as ops
from ..schemas import KNOWN_KINDS
from ..sources import commands, read_requests, read_table
from ..sources.requests import commands_of
from .run import Run


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def register_users(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Apply sign-ups; the next shop_users snapshot stores digests, never plain passwords."""
    users = read_table(spark, root, "shop_users")
    signups = commands(read_requests(spark, root), "signup", "email", "password", "user_name", "phone")
    run = run or Run(spark, "register_users")
    outcomes = run.save("signup_outcomes", ops.signup_outcomes(signups, users))
    run.save("shop_users", ops.apply_signups(users, outcomes))
    run.commit()
    return outcomes.select("seq", "status", "email", "password_hash", "user_id")


def audit_logins(spark: SparkSession, root: str) -> DataFrame:
    attempts = commands(read_requests(spark, root), "login", "email", "password")
    return ops.login_outcomes(attempts, read_table(spark, root, "shop_users"))


def login_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: attempts, successes, wrong passwords and last attempt over the log's logins."""
    attempts = commands(read_requests(spark, root), "login", "email", "password")
    return ops.login_audit_summary(attempts, read_table(spark, root, "shop_users"))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.user_profiles(*_t(spark, root, "shop_users", "addresses"))


def profile_counters(spark: SparkSession, root: str) -> DataFrame:
    return ops.profile_counters(*_t(spark, root, "shop_users", "reviews", "product_clicks", "order_lines"))


def register_coupons(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    posts = commands(read_requests(spark, root), "coupon_post", "user_id", "coupon_name", "coupon_number")
    run = run or Run(spark, "register_coupons")
    outcomes = run.save("coupon_outcomes", ops.coupon_outcomes(posts))
    run.save("coupons_added", ops.accepted_coupons(outcomes))
    run.commit()
    return outcomes


def address_book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "addresses").select(*ops.ADDRESS_COLUMNS)


ADDRESS_FIELDS = ("user_id", "recipient", "address", "recipient_phone", "request_note")


def add_addresses(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    addresses = read_table(spark, root, "addresses")
    adds = commands(read_requests(spark, root), "address_add", *ADDRESS_FIELDS)
    run = run or Run(spark, "add_addresses")
    outcomes = run.save("address_add_outcomes", ops.address_add_outcomes(adds, addresses))
    run.save("addresses", ops.apply_address_adds(addresses, outcomes))
    run.commit()
    return outcomes.select("seq", "status", "user_id", "address_no", "is_default")


def update_addresses(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    addresses = read_table(spark, root, "addresses")
    updates = commands(read_requests(spark, root), "address_update", *ADDRESS_FIELDS, "address_no")
    run = run or Run(spark, "update_addresses")
    outcomes = run.save("address_update_outcomes", ops.address_update_outcomes(updates, addresses))
    nxt = run.save("addresses", ops.apply_address_updates(addresses, outcomes))
    run.commit()
    return nxt


def delete_addresses(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    addresses = read_table(spark, root, "addresses")
    deletes = commands(read_requests(spark, root), "address_delete", "user_id", "address_no")
    run = run or Run(spark, "delete_addresses")
    outcomes = run.save("address_delete_outcomes", ops.address_delete_outcomes(deletes, addresses))
    nxt = run.save("addresses", ops.apply_address_deletes(addresses, outcomes))
    run.commit()
    return nxt


def set_default_address(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    addresses = read_table(spark, root, "addresses")
    cmds = commands(read_requests(spark, root), "address_default", "user_id", "address_no", "make_default")
    run = run or Run(spark, "set_default_address")
    outcomes = run.save("address_default_outcomes", ops.address_default_outcomes(cmds, addresses))
    nxt = run.save("addresses", ops.apply_address_defaults(addresses, outcomes))
    run.commit()
    return nxt.select("user_id", "address_no", "is_default")


# Reference SQL (DuckDB, RE2 regexes: no backreferences, so repeated characters are spelled out).
_WORD = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_"
_REPEATED = "(" + "|".join(ch * 3 for ch in _WORD) + ")"
_SPACE = "\\t\\n\\x0B\\f\\r "
_EMAIL = f"^[^@{_SPACE}]+@[^@{_SPACE}]+\\.[^@{_SPACE}]+$"

REGISTER_USERS_SQL = f"""
with c as (
  select distinct on (seq) seq, email, password, user_name, phone from requests where kind = 'signup'
),
j as (
  select c.*, rtrim(lower(email)) as k,
    case when email is null or email = '' then 'missing_email'
         when not regexp_full_match(email, '{_EMAIL}') then 'bad_email'
         when password is null or not (regexp_matches(password, '[A-Za-z]') and regexp_matches(password, '[0-9]')
              and regexp_matches(password, '[!@#$%^*+=\\-]') and length(password) >= 8) then 'weak_password'
         when regexp_matches(password, '{_REPEATED}') then 'repeated_password'
         when user_name is null or not regexp_full_match(user_name, '[가-힣]{{2,4}}') then 'bad_name'
         when phone is null or not regexp_full_match(phone, '[0-9]{{3}}-[0-9]{{3,4}}-[0-9]{{4}}') then 'bad_phone'
    end as pre
  from c
),
f as (
  select k, min(seq) as first from j where pre is null
    and k not in (select rtrim(lower(email)) from shop_users) group by k
),
o as (
  select j.seq, coalesce(j.pre, case when j.seq = f.first then 'ok' else 'duplicate_email' end) as status,
         j.email, j.password
  from j left join f using (k)
)
select seq, status, email, case when status = 'ok' then '<digest>' end as password_hash,
       case when status = 'ok' then (select coalesce(max(user_id), 0) from shop_users)
                                    + row_number() over (partition by status = 'ok' order by seq) end as user_id
from o
"""

USER_PROFILES_SQL = """
with d as (
  select user_id, arg_min({'recipient': recipient, 'address': address, 'recipient_phone': recipient_phone},
                          address_no) as a
  from addresses where is_default group by user_id
)
select u.user_id, u.user_name, u.email, u.phone, d.a.recipient as recipient, d.a.address as address,
       d.a.recipient_phone as recipient_phone
from shop_users u left join d using (user_id)
"""

PROFILE_COUNTERS_SQL = """
select u.user_id, u.user_name, u.email, u.phone,
       (select count(*) from reviews r where r.user_id = u.user_id) as reviews_written,
       (select count(*) from product_clicks c where c.user_id = u.user_id) as products_viewed,
       (select count(*) from order_lines o where o.user_id = u.user_id) as order_line_count
from shop_users u
"""

REGISTER_COUPONS_SQL = """
select seq, case when user_id is null then 'invalid_command'
                 when coupon_number is null or coupon_number <> '20' then 'invalid_coupon' else 'ok' end as status,
       user_id, coupon_name, coupon_number
from (select distinct on (seq) * from requests where kind = 'coupon_post')
"""

ADDRESS_BOOK_SQL = """
select user_id, address_no, recipient, address, recipient_phone, request_note, is_default, created_at from addresses
"""

_ADDRESS_STATUS = """
case when user_id is null then 'invalid_command'
     when recipient is null or recipient = '' then 'missing_recipient'
     when recipient_phone is null or recipient_phone = '' then 'missing_phone'
     when not regexp_full_match(recipient, '[가-힣]{2,4}') then 'bad_recipient'
     when not regexp_full_match(recipient_phone, '[0-9]{3}-[0-9]{3,4}-[0-9]{4}') then 'bad_phone'
     else 'ok' end
"""

ADD_ADDRESSES_SQL = f"""
with c as (select distinct on (seq) * from requests where kind = 'address_add'),
s as (select seq, user_id, {_ADDRESS_STATUS} as status from c),
t as (select user_id, max(address_no) as top from addresses group by user_id),
n as (
  select s.seq, coalesce(t.top, 0) + row_number() over (partition by s.user_id order by s.seq) as address_no,
         row_number() over (partition by s.user_id order by s.seq) = 1 and t.top is null as is_default
  from s left join t using (user_id) where s.status = 'ok'
)
select s.seq, s.status, s.user_id, n.address_no, n.is_default from s left join n using (seq)
"""

UPDATE_ADDRESSES_SQL = f"""
with c as (select distinct on (seq) * from requests where kind = 'address_update'),
s as (
  select c.*, case when {_ADDRESS_STATUS} <> 'ok' then {_ADDRESS_STATUS}
                   when not exists (select 1 from addresses a where a.user_id = c.user_id
                                    and a.address_no = c.address_no) then 'not_found' else 'ok' end as status
  from c
),
l as (
  select user_id, address_no, arg_max({{'recipient': recipient, 'address': address,
                                        'recipient_phone': recipient_phone, 'request_note': request_note}}, seq) as v
  from s where status = 'ok' group by all
)
select a.user_id, a.address_no,
       case when l.v is not null then l.v.recipient else a.recipient end as recipient,
       case when l.v is not null then l.v.address else a.address end as address,
       case when l.v is not null then l.v.recipient_phone else a.recipient_phone end as recipient_phone,
       case when l.v is not null then l.v.request_note else a.request_note end as request_note,
       a.is_default, a.created_at
from addresses a left join l using (user_id, address_no)
"""

DELETE_ADDRESSES_SQL = """
with c as (select distinct on (seq) * from requests where kind = 'address_delete'),
gone as (
  select distinct user_id, address_no from c
  where exists (select 1 from addresses a where a.user_id = c.user_id and a.address_no = c.address_no)
)
select a.user_id, a.address_no, a.recipient, a.address, a.recipient_phone, a.request_note, a.is_default, a.created_at
from addresses a where not exists (select 1 from gone g where g.user_id = a.user_id and g.address_no = a.address_no)
"""

SET_DEFAULT_ADDRESS_SQL = """
with c as (select distinct on (seq) * from requests where kind = 'address_default'),
ok as (
  select * from c where user_id is not null and address_no is not null and make_default is not null
    and exists (select 1 from addresses a where a.user_id = c.user_id and a.address_no = c.address_no)
),
l as (select user_id, arg_max({'address_no': address_no, 'make_default': make_default}, seq) as v from ok
      group by user_id)
select a.user_id, a.address_no,
       case when l.v is null then a.is_default else l.v.make_default and l.v.address_no = a.address_no end
         as is_default
from addresses a left join l using (user_id)
"""


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's visits over the log, and whether they looked, filled the cart or ordered."""
    return ops.customer_visits(commands_of(read_requests(spark, root), KNOWN_KINDS, "user_id"))


CUSTOMER_VISITS_SQL = f"""
with r as (select distinct seq, ts, kind, user_id from requests
           where user_id is not null and kind in ({", ".join(f"'{kind}'" for kind in KNOWN_KINDS)})),
g as (select *, ts - lag(ts) over (partition by user_id order by ts, seq) > interval 30 minute as late from r),
v as (select *, count(*) filter (late) over (partition by user_id order by ts, seq) as visit from g)
select user_id, min(ts) as started_at, max(ts) as ended_at, count(*) as requests,
       count(*) filter (kind = 'click') as clicks, count(*) filter (kind = 'search') as searches,
       count(*) filter (kind = 'cart_add') as cart_adds,
       count(*) filter (kind in ('checkout', 'payment_confirm')) as orders
from v group by user_id, visit
"""
