"""Videos stored in the site's four historical layouts, brought to the canonical one.

Layouts (owner column, URL column, duration column, visibility):

* ``core``          creator_id, playback_hls_url, duration_s, smallint 0/1/2
* ``user_owned``    user_id, video_url, duration_sec, none (public)
* ``social``        creator_id, playback_url, duration_s, text
* ``typed``         creator_id, video_url, duration_seconds, 'public' | 'unlisted' | 'private'

The canonical layout is owned by a user: creator ids are mapped to the
creator row's user_id (NULL when the creator is unknown or has no user), and
text visibility maps public, unlisted, private to 0, 1, 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.schemas import TABLES

LAYOUTS = {
    "core": {"owner": "creator_id", "url": "playback_hls_url", "duration": "duration_s", "visibility": "smallint"},
    "user_owned": {"owner": "user_id", "url": "video_url", "duration": "duration_sec", "visibility": None},
    "social": {"owner": "creator_id", "url": "playback_url", "duration": "duration_s", "visibility": "text"},
    "typed": {"owner": "creator_id", "url": "video_url", "duration": "duration_seconds", "visibility": "text"},
}
VISIBILITY_CODES = {"public": 0, "unlisted": 1, "private": 2}


def _visibility(kind: str | None, col: str = "visibility") -> Column:
    if kind is None:
        return F.lit(0).cast("smallint")
    if kind == "smallint":
        return F.col(col).cast("smallint")
    mapping = F.create_map(*[x for k, v in VISIBILITY_CODES.items() for x in (F.lit(k), F.lit(v))])
    text = F.lower(F.trim(F.col(col)))
    return F.coalesce(mapping[text], text.try_cast("smallint")).cast("smallint")


def conform_videos(layouts: dict[str, DataFrame], creators: DataFrame) -> DataFrame:
    """Union of the given layout frames in the canonical videos layout."""
    owners = creators.select(F.col("id").alias("_creator_id"), F.col("user_id").alias("_owner_user"))
    canonical = [f.name for f in TABLES["videos"].fields]
    parts = []
    for name, df in layouts.items():
        spec = LAYOUTS[name]
        if spec["owner"] == "creator_id":
            df = df.join(owners, df["creator_id"] == owners["_creator_id"], "left")
            user = F.col("_owner_user")
        else:
            user = F.col("user_id")
        last = F.col("last_engaged_at") if "last_engaged_at" in df.columns else F.lit(None).cast("timestamp")
        parts.append(df.select(
            "id", user.alias("user_id"), "title", "description", F.col(spec["url"]).alias("playback_hls_url"),
            F.col(spec["duration"]).cast("int").alias("duration_s"),
            _visibility(spec["visibility"]).alias("visibility"), "created_at", last.alias("last_engaged_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*canonical)
