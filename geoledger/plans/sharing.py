"""Copies of the access tables for analysis by others, with pseudonyms for people, devices and addresses.

A pseudonym is the keyed hash HMAC-SHA256 of a value. Equal values stay equal, within and
between tables, but without the secret nobody can try out known names or addresses.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import clean_text, first_forwarded_address, is_blank
from geoledger.plans.sync import write_table
from geoledger.session import new_run_dir
from geoledger.sources.tables import Tables

HASH_BLOCK = 64
# How values are made comparable, and the columns of each table that get pseudonyms.
EXACT = {
    "app_users": ["id", "employee_code", "full_name", "initials", "phone"],
    "auth_accounts": ["id", "user_id"],
    "auth_events": ["account_id", "user_id", "session_id"],
}
LOGIN_NAMES = {
    "app_users": ["login_username", "email"], "auth_accounts": ["login_email"], "auth_events": ["login_identifier"]}
ADDRESSES = {"auth_events": ["ip_address"]}
LEFT_OUT = ["password_hash", "user_agent", "metadata"]


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of text in hexadecimal; null stays null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def shareable(table: DataFrame, name: str, secret: str) -> DataFrame:
    """The table's copy without secrets and free text; blank values become null."""
    known = {c: F.when(~is_blank(c), F.col(c)) for c in EXACT[name]}
    known |= {c: F.lower(clean_text(c)) for c in LOGIN_NAMES[name]}
    known |= {c: first_forwarded_address(c) for c in ADDRESSES.get(name, [])}
    return table.withColumns({c: pseudonym(v, secret) for c, v in known.items()}).drop(*LEFT_OUT)


def shareable_access_log(tables: dict[str, DataFrame], folder: str, secret: str) -> DataFrame:
    """Write the copies of users, accounts and access events to ``folder``; return that of the events.

    The secret becomes part of the query plan, so keep Spark's event logs from those who get the copies.
    """
    written = {name: write_table(shareable(tables[name], name, secret), f"{folder}/{name}") for name in EXACT}
    return written["auth_events"]


def shareable_access_log_job(spark: SparkSession, data_dir: str, secret: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Access events under pseudonyms. Without a ``secret`` a new one is drawn, so that no other run matches."""
    t = Tables(spark, data_dir)
    tables = {name: getattr(t, name) for name in EXACT}
    folder = out_dir or new_run_dir(spark, "shareable_access_log")
    events = shareable_access_log(tables, folder, secret or secrets.token_hex(32))
    return events.select("id", "event_type", "account_id", "user_id", "session_id", "login_identifier", "ip_address",
                         "created_at")
