"""Table health: key uniqueness, dangling references, value rules and a per-table report.

Parquet enforces no keys or checks, so the constraints of the site's schema
become queries. Counting happens before any join: children are grouped by the
referenced value first (map-side partial aggregation collapses hot values),
and only the distinct values are anti-joined to their parents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (table, key name, key columns, expression per column) for every unique key.
UNIQUE_KEYS = [
    ("users", "id", ["id"]), ("users", "handle", ["handle"]),
    ("creators", "id", ["id"]), ("creators", "user_id", ["user_id"]), ("creators", "wallet", ["wallet"]),
    ("creators", "token_mint", ["token_mint"]), ("creators", "handle", ["handle"]),
    ("tokens", "mint", ["mint"]), ("wallet_owners", "owner", ["owner"]), ("posts", "id", ["id"]),
    ("videos", "id", ["id"]), ("comments", "id", ["id"]), ("token_orders", "id", ["id"]),
    ("ledger_entries", "id", ["id"]), ("follows", "follower_id,followee_id", ["follower_id", "followee_id"]),
    ("likes", "object_type,object_id,user_id", ["object_type", "object_id", "user_id"]),
]
# Keys compared ignoring case.
CASE_FOLDED = {("creators", "handle")}

# (child table, column, parent table, parent column, child filter) for every reference.
REFERENCES = [
    ("creators", "user_id", "users", "id", None), ("wallet_owners", "user_id", "users", "id", None),
    ("follows", "follower_id", "users", "id", None), ("follows", "followee_id", "users", "id", None),
    ("posts", "user_id", "users", "id", None), ("videos", "user_id", "users", "id", None),
    ("likes", "user_id", "users", "id", None), ("comments", "user_id", "users", "id", None),
    ("tokens", "creator_id", "creators", "id", None), ("token_orders", "mint", "tokens", "mint", None),
    ("ledger_entries", "mint", "tokens", "mint", None), ("ledger_entries", "order_id", "token_orders", "id", None),
]
POLYMORPHIC = [("likes", "object_id"), ("comments", "object_id")]


def rules() -> dict[str, tuple[str, Column]]:
    """Check and not-null rules: name -> (table, column that is True on a violating row).

    Check rules pass on NULL, as SQL CHECK constraints do.
    """
    c = F.col
    return {
        "token_orders.amount_in_positive": ("token_orders", c("amount_in") <= 0),
        "token_orders.amount_out_nonnegative": ("token_orders", c("amount_out") < 0),
        "token_orders.side_known": ("token_orders", ~c("side").isin("buy", "sell")),
        "token_orders.payer_not_null": ("token_orders", c("payer").isNull()),
        "tokens.decimals_range": ("tokens", ~c("decimals").between(0, 9)),
        "tokens.symbol_not_null": ("tokens", c("symbol").isNull()),
        "tokens.decimals_not_null": ("tokens", c("decimals").isNull()),
        "tokens.initial_supply_not_null": ("tokens", c("initial_supply").isNull()),
        "tokens.created_at_not_null": ("tokens", c("created_at").isNull()),
        "videos.visibility_known": ("videos", ~c("visibility").isin(0, 1, 2)),
        "videos.user_id_not_null": ("videos", c("user_id").isNull()),
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union in a balanced tree, so building the plan stays cheap for many parts."""
    while len(parts) > 1:
        parts = [parts[i].unionByName(parts[i + 1]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def check_unique_keys(tables: dict) -> DataFrame:
    """Key values held by two or more rows: table_name, key_name, key_value, n_rows.

    All keys of one table are counted in a single aggregation over grouping
    sets, so each table is scanned once however many unique keys it has.
    """
    by_table: dict[str, list] = {}
    for table, name, cols in UNIQUE_KEYS:
        by_table.setdefault(table, []).append((name, cols))
    parts = []
    for table, keys in by_table.items():
        columns = sorted({c for _, cols in keys for c in cols})
        df = tables[table].select(*[(F.lower(F.col(c)) if (table, c) in CASE_FOLDED else F.col(c)).alias(c)
                                    for c in columns])
        sets = [[F.col(c) for c in cols] for _, cols in keys]
        counted = df.groupingSets(sets, *columns).agg(F.count(F.lit(1)).alias("n_rows"),
                                                      F.grouping_id().alias("_gid"))
        # grouping_id sets a bit for every column left out of a grouping set;
        # one projection names each set's key and renders its value.
        name_of, value_of, complete = None, None, None
        for name, cols in keys:
            gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
            is_set = F.col("_gid") == gid
            value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
            filled = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            name_of = (F.when(is_set, F.lit(name)) if name_of is None else name_of.when(is_set, F.lit(name)))
            value_of = (F.when(is_set, value) if value_of is None else value_of.when(is_set, value))
            complete = (F.when(is_set, filled) if complete is None else complete.when(is_set, filled))
        parts.append(counted.filter((F.col("n_rows") > 1) & complete).select(
            F.lit(table).alias("table_name"), name_of.alias("key_name"), value_of.alias("key_value"), "n_rows"))
    return _union(parts)


def check_references(tables: dict) -> DataFrame:
    """Non-NULL references with no parent: table_name, column_name, value, n_rows.

    Every child row is exploded into its references tagged with the parent
    they must match, all references are counted in one aggregation (map-side
    partial counts collapse hot values), and the distinct values are
    anti-joined once against a tagged union of the parent keys.
    """
    refs: dict[str, list] = {}
    for child, col, parent, pcol, _ in REFERENCES:
        refs.setdefault(child, []).append((col, F.lit(parent)))
    for child, col in POLYMORPHIC:
        parent = F.when(F.col("object_type") == "post", F.lit("posts")).when(
            F.col("object_type") == "video", F.lit("videos"))
        refs.setdefault(child, []).append((col, parent))
    children = _union([
        tables[child].select(F.lit(child).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value"), parent.alias("parent"))
            for col, parent in cols])).alias("r")).select("table_name", "r.*")
        for child, cols in refs.items()])
    counted = (children.filter(F.col("value").isNotNull())
               .groupBy("table_name", "column_name", "parent", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    keys = sorted({(parent, pcol) for _, _, parent, pcol, _ in REFERENCES} | {("posts", "id"), ("videos", "id")})
    parents = _union([tables[parent].select(F.lit(parent).alias("parent"), F.col(pcol).alias("value"))
                      for parent, pcol in keys])
    orphans = counted.join(parents, ["parent", "value"], "left_anti")
    return orphans.groupBy("table_name", "column_name", "value").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"))


def _rules_by_table() -> dict[str, list]:
    by_table: dict[str, list] = {}
    for name, (table, broken) in rules().items():
        by_table.setdefault(table, []).append((name, F.coalesce(broken, F.lit(False))))
    return by_table


def check_values(tables: dict) -> DataFrame:
    """Violations per rule, every rule listed (0 included): one aggregation per table."""
    counts = []
    for table, checks in _rules_by_table().items():
        agg = tables[table].agg(*[F.count_if(b).alias(f"r{i}") for i, (_, b) in enumerate(checks)])
        stack = F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations"))
                                   for i, (n, _) in enumerate(checks)]))
        counts.append(agg.select(stack))
    return _union(counts).select("rule", F.col("violations").cast("bigint"))


def violating_rows(tables: dict) -> DataFrame:
    """The rows breaking each rule, as JSON text, tagged with the rule (a side output of the checks)."""
    rows = []
    for table, checks in _rules_by_table().items():
        df = tables[table]
        for n, b in checks:
            rows.append(df.filter(b).select(F.lit(n).alias("rule"), F.to_json(F.struct(*df.columns)).alias("row")))
    return _union(rows)


def health_report(tables: dict, names: list[str]) -> DataFrame:
    """One line per table: rows, exact repeats, key violations, orphans and rule violations."""
    # Grouping by every column (NULLs group together) gives both sizes in one pass:
    # the groups are the distinct rows and their sizes sum to the row count.
    sizes = _union([
        tables[n].groupBy(*tables[n].columns).agg(F.count(F.lit(1)).alias("_m")).agg(
            F.coalesce(F.sum("_m"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")).select(
            F.lit(n).alias("table_name"), "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated_rows"))
        for n in names])
    keys = check_unique_keys(tables).groupBy("table_name").agg(F.sum("n_rows").alias("n_key_violations"))
    orphans = check_references(tables).groupBy("table_name").agg(F.sum("n_rows").alias("n_orphans"))
    viol = check_values(tables).select(F.split("rule", r"\.").getItem(0).alias("table_name"), "violations").groupBy(
        "table_name").agg(F.sum("violations").alias("n_rule_violations"))
    out = sizes.join(keys, "table_name", "left").join(orphans, "table_name", "left").join(viol, "table_name", "left")
    return out.select("table_name", F.col("n_rows").cast("bigint"), F.col("n_repeated_rows").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_key_violations", "n_orphans", "n_rule_violations")])
