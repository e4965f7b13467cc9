"""Text rules of the request validators, as JVM-side column expressions.

Lengths are counted in UTF-16 code units, as the site's JavaScript validators
count them. Patterns end with ``\\z`` so a trailing newline never passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DIGITS_PATTERN = r"^[0-9]{1,38}\z"

# WHATWG URL parsing, reduced to the checks that decide acceptance without a
# base: leading/trailing C0 controls and spaces are ignored, tabs and
# newlines are dropped; a scheme is required; the special schemes http,
# https, ws, wss and ftp need a host without forbidden code points and a
# numeric port of at most 65535; other schemes accept any remainder.
# A host is an IPv6 address in brackets or a name, whose percent-encoded bytes
# are decoded first; a name that ends in a number must be an IPv4 address.
_SPECIAL_URL = r"(?s)^(?i:https?|wss?|ftp):[/\\]*(?:[^/\\?#]*@)?(\[[^/\\?#\]]*\]|[^/\\?#:\[\]]+)(?::([0-9]*))?(?:[/\\?#].*)?\z"
_HOST_NAME = r"^[^\x00-\x20\x7F#/:<>?@\[\\\]^|%]+\z"
_ENDS_IN_NUMBER = r"(?:^|\.)(?:[0-9]+|0[xX][0-9a-fA-F]*)\.?\z"
_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_GROUP = r"[0-9a-fA-F]{1,4}"
_TAIL = rf"(?:{_GROUP}:{_GROUP}|{_BYTE}(?:\.{_BYTE}){{3}})"


def _ipv6_pattern() -> str:
    """Eight groups of which one run may be left out as '::'; the last two may be written as an IPv4 address."""
    forms = [rf"(?:{_GROUP}:){{6}}{_TAIL}"]
    for left in range(6):  # groups that may stand before '::', with 5 - left before the tail
        before = rf"(?:(?:{_GROUP}:){{0,{left - 1}}}{_GROUP})?" if left else ""
        forms.append(rf"{before}::(?:{_GROUP}:){{{5 - left}}}{_TAIL}")
    forms += [rf"(?:(?:{_GROUP}:){{0,5}}{_GROUP})?::{_GROUP}", rf"(?:(?:{_GROUP}:){{0,6}}{_GROUP})?::"]
    return rf"^\[(?:{'|'.join(forms)})\]\z"


_IPV6 = _ipv6_pattern()
_OTHER_URL = r"^(?!(?i:https?|wss?|ftp):)[A-Za-z][A-Za-z0-9+.\-]*:.*\z"


def utf16_length(col: Column) -> Column:
    return F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2)


def is_uuid(col: Column) -> Column:
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def is_digits(col: Column) -> Column:
    """1 to 38 ASCII digits and nothing else."""
    return F.coalesce(col.rlike(DIGITS_PATTERN), F.lit(False))


def _is_ipv4(host: Column) -> Column:
    """Up to four decimal, octal (leading 0) or hexadecimal numbers; the last one fills the bytes that are left."""
    parts = F.split(F.regexp_replace(host, r"\.\z", ""), r"\.")
    numbers = F.transform(parts, lambda p: F.when(p.rlike(r"^0[xX][0-9a-fA-F]*\z"),
                                                  F.conv(F.concat(F.lit("0"), F.substring(p, 3, 1 << 20)), 16, 10))
                          .when(p.rlike(r"^0[0-7]*\z"), F.conv(p, 8, 10))
                          .when(p.rlike(r"^[1-9][0-9]*\z"), F.conv(p, 10, 10)).cast("decimal(20,0)"))
    n = F.size(numbers)
    fits = F.forall(F.transform(numbers, lambda x, i: F.coalesce(
        x < F.when(i == n - 1, F.pow(F.lit(256.0), 5 - n)).otherwise(F.lit(256.0)), F.lit(False))), lambda ok: ok)
    return (n <= 4) & fits


def is_url(col: Column) -> Column:
    """Whether a WHATWG URL parser accepts the text with no base URL."""
    trimmed = F.regexp_replace(F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), r"[\t\n\r]", "")
    written = F.regexp_extract(trimmed, _SPECIAL_URL, 1)
    port = F.regexp_replace(F.regexp_extract(trimmed, _SPECIAL_URL, 2), "^0+", "")
    # A plus sign stands for itself in a host.
    name = F.try_url_decode(F.replace(written, F.lit("+"), F.lit("%2B")))
    named = name.rlike(_HOST_NAME) & (~name.rlike(_ENDS_IN_NUMBER) | _is_ipv4(name))
    special = (trimmed.rlike(_SPECIAL_URL) & F.when(written.startswith("["), written.rlike(_IPV6)).otherwise(named)
               & ((port == "") | (F.length(port) <= 5) & (port.try_cast("int") <= 65535)))
    return F.coalesce(special | trimmed.rlike(_OTHER_URL), F.lit(False))


def initcap_words(col: Column) -> Column:
    """Capitalise every run of letters and digits, lower-casing the rest of the run.

    Spark's ``initcap`` only splits on spaces; here any character that is not a
    letter or digit starts a new word, so 'bob_smith-x' becomes 'Bob_Smith-X'.
    """
    runs = F.regexp_extract_all(col, F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(col.isNull(), None).otherwise(F.array_join(capped, ""))
