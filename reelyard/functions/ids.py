"""Ids derived from natural keys.

New rows get ids that are a hash of what made them (a request id, an order id
and a leg), shaped as a UUID. A retried task or a rerun job derives the same
ids, so appends can be made idempotent with an anti-join on id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_uuid(number: Column) -> Column:
    """A 64-bit number in hexadecimal, padded and shaped as a UUID."""
    return F.regexp_replace(F.lpad(F.lower(F.hex(number)), 32, "0"), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def key_uuid(namespace: str, *parts: Column) -> Column:
    h = F.sha2(F.concat_ws("\x1f", F.lit(namespace), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                      F.substring(h, 17, 4), F.substring(h, 21, 12))
