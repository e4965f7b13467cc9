"""Loading tables into the constrained schema: what is kept satisfies every rule, reference and unique key.

Rows enter in order of creation. A row is turned away for the first of these
reasons that applies:

* ``rule``       it breaks a value rule;
* ``reference``  it names a parent that was not kept;
* ``key``        a row kept before it holds one of its unique values.

A row turned away holds no value, so a later row may take its values. With one
unique key the first row of each value is kept, found in one pass over the
table. Where a table has several unique keys this is settled in rounds over the contested
values only: a row that comes first for all its values is kept, rows that
share a value with it leave, and what they leave behind is judged again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.quality import CASE_FOLDED, POLYMORPHIC, REFERENCES, UNIQUE_KEYS, rules
from reelyard.schemas import PRIMARY_KEYS
from reelyard.session import cut_lineage

# Parents come before the tables that refer to them.
LOAD_ORDER = ("users", "creators", "wallet_owners", "tokens", "posts", "videos", "follows", "likes", "comments",
              "token_orders", "ledger_entries")


def row_key(name: str) -> Column:
    """The primary key of a table's row as text, its parts joined by '|'."""
    parts = PRIMARY_KEYS[name]
    return F.col(parts[0]) if len(parts) == 1 else F.concat_ws("|", *parts)


def _breaks_a_rule(name: str) -> Column:
    broken = [F.coalesce(check, F.lit(False)) for table, check in rules().values() if table == name]
    return reduce(lambda a, b: a | b, broken, F.lit(False))


def _orphans_marked(rows: DataFrame, name: str, kept: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_orphan``: whether a reference that isn't null names no kept row."""
    links = [(F.lit(parent), column, kept[parent].select(F.lit(parent).alias("_kind"), F.col(key).alias("_value")))
             for child, column, parent, key, _ in REFERENCES if child == name]
    for child, column in POLYMORPHIC:
        if child == name:
            objects = [kept[table].select(F.lit(kind).alias("_kind"), F.col("id").alias("_value"))
                       for kind, table in (("post", "posts"), ("video", "videos"))]
            links.append((F.col("object_type"), column, objects[0].unionByName(objects[1])))
    rows = rows.withColumn("_orphan", F.lit(False))
    for kind, column, parents in links:
        # Ids of kept rows are unique, so the join never repeats a row.
        parents = parents.filter("_value IS NOT NULL").withColumn("_found", F.lit(True))
        rows = (rows.join(parents, (kind == F.col("_kind")) & (F.col(column) == F.col("_value")), "left")
                .withColumn("_orphan", F.col("_orphan") | (F.col(column).isNotNull() & F.col("_found").isNull()))
                .drop("_kind", "_value", "_found"))
    return rows


def _unique_values(name: str) -> list[tuple[list[Column], Column]]:
    """For each unique key of a table, its parts as they are compared and whether a row fills them all."""
    keys = []
    for columns in (cols for table, _, cols in UNIQUE_KEYS if table == name):
        parts = [F.lower(c) if (name, c) in CASE_FOLDED else F.col(c) for c in columns]
        keys.append((parts, reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])))
    return keys


def _place(name: str) -> list[str]:
    """The columns that rows enter by."""
    return ["created_at", *PRIMARY_KEYS[name], "_content", "_row"]


def _repeats_marked(judged: DataFrame, name: str) -> DataFrame:
    """``judged`` with the reason 'key' on fit rows whose only unique key an earlier fit row holds."""
    (parts, filled), = _unique_values(name)
    # Rows that claim nothing stand alone, so they never gather in one task.
    columns = {f"_part{i}": p for i, p in enumerate(parts)} | {
        "_alone": F.when(F.col("turned_away_for").isNotNull() | ~filled, F.col("_row"))}
    order = Window.partitionBy(*columns).orderBy(*_place(name))
    return (judged.withColumns(columns).repartition(*columns).withColumn("_nth", F.row_number().over(order))
            .withColumn("turned_away_for", F.when(F.col("_nth") > 1, F.lit("key")).otherwise(F.col("turned_away_for")))
            .drop(*columns, "_nth"))


def _claims(rows: DataFrame, name: str) -> DataFrame:
    """One row per unique value that a row holds (``key``, ``value``, ``claim``); smaller claims come first."""
    values = []
    for number, (parts, filled) in enumerate(_unique_values(name)):
        values.append(F.when(filled, F.struct(F.lit(number).alias("key"), F.array(*parts).alias("value"))))
    claim = F.struct(*_place(name))
    return rows.select(claim.alias("claim"), F.explode(F.array_compact(F.array(*values))).alias("v")).select("v.*", "claim")


def latecomers(claims: DataFrame) -> DataFrame:
    """The claims (column ``claim``) of rows that lose a value to a row kept before them.

    ``claims`` has a row per ``key``, ``value`` and ``claim``, where a claim
    stands for one row and gives its place in the order. Values that only one
    row holds are settled by a count and take no part in the rounds.
    """
    value = ["key", "value"]
    firsts = claims.groupBy(*value).agg(F.min("claim").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    lost = []
    contested = cut_lineage(claims.join(firsts, value))
    while not contested.isEmpty():
        winners = contested.groupBy("claim").agg(F.every(F.col("claim") == F.col("first")).alias("wins")).filter("wins")
        # The winner of a value is its first claim, so a value is taken where that one wins.
        taken = contested.join(winners.select(F.col("claim").alias("first")), "first", "left_semi")
        out = cut_lineage(taken.filter(F.col("claim") != F.col("first")).select("claim").distinct())
        lost.append(out)
        open_claims = (contested.join(winners, "claim", "left_anti").join(out, "claim", "left_anti")
                       .select(*value, "claim"))
        firsts = open_claims.groupBy(*value).agg(F.min("claim").alias("first"))
        contested = cut_lineage(open_claims.join(firsts, value))
    return reduce(DataFrame.unionByName, lost) if lost else contested.select("claim")


def admit(name: str, rows: DataFrame, kept: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split one table into the rows to keep and those turned away, given the tables kept before it.

    The rows turned away also carry ``row_key`` and ``turned_away_for``, the reason. Of rows that
    are equal in every column the first is kept and the others repeat its key.
    """
    marked = _orphans_marked(rows.withColumn("_content", F.xxhash64(*rows.columns)), name, kept)
    reason = F.when(_breaks_a_rule(name), F.lit("rule")).when(F.col("_orphan"), F.lit("reference"))
    judged = marked.withColumns({"turned_away_for": reason, "_row": F.monotonically_increasing_id()}).drop("_orphan")
    if len(_unique_values(name)) == 1:
        judged = cut_lineage(_repeats_marked(judged, name))
    else:
        judged = cut_lineage(judged)
        late = latecomers(_claims(judged.filter("turned_away_for IS NULL"), name)).select("claim._row", F.lit("key").alias("_late"))
        judged = cut_lineage(judged.join(late, "_row", "left").withColumn("turned_away_for", F.coalesce("turned_away_for", "_late")))
    return (judged.filter("turned_away_for IS NULL").select(*rows.columns),
            judged.filter("turned_away_for IS NOT NULL").select(row_key(name).alias("row_key"), "turned_away_for", *[F.col(c) for c in rows.columns]))
