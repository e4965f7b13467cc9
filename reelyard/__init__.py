"""Set-based analytics for a short-video and creator-token site, built on Spark.

The package ranks trending posts and videos, builds feeds and listings for
every user at once, prices and settles token orders into a ledger, validates
and applies the write-request log in bulk, and keeps a few results current
with Structured Streaming. Every job is a DataFrame-in, DataFrame-out
function; the ``plans`` package wires them to stored tables.
"""

from reelyard.session import build_session

__all__ = ["build_session"]
