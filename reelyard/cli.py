"""Command line: run a job over a folder of tables and store or show its result.

    python -m reelyard list
    python -m reelyard run trending_page <tables> [--out <folder>] [--show N] [--master local[8]]

Each job is a plan function f(spark, location) with its default parameters.
``--out`` writes the result as Parquet (the folder must be new); otherwise
the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from reelyard.plans import changes, feeds, ledger, quality, trending
from reelyard.session import build_session

JOBS = {
    "trending_page": trending.page_global, "trending_refresh": trending.trending_refresh,
    "trending_all_models": trending.all_models, "trending_windows": trending.multi_window_refresh,
    "trending_breakdown": trending.breakdown, "trending_personalized": trending.personalized,
    "creator_summary": trending.creator_summary, "engagement_counts": trending.engagement_counts, "follower_counts": trending.follower_counts,
    "activity_log": feeds.activity_log, "home_feed": feeds.home_feed, "posts_by_user": feeds.posts_by_user,
    "videos_by_handle": feeds.videos_by_handle, "following_lists": feeds.following_lists,
    "wallet_balances": ledger.wallet_balances, "wallet_holdings": ledger.wallet_holdings,
    "quotes": ledger.quote_batch, "order_previews": ledger.order_preview_batch,
    "order_settlement": ledger.order_settlement, "ledger_reconciliation": ledger.ledger_order_reconciliation,
    "token_launches": ledger.token_launch_batch, "trade_volume": ledger.token_trade_volume,
    "follow_changes": changes.follow_changes_apply, "like_changes": changes.like_changes_apply,
    "comment_changes": changes.comment_changes_apply, "user_upserts": changes.user_upserts_apply,
    "creator_upserts": changes.creator_upserts_apply, "wallet_bindings": changes.wallet_bindings_apply,
    "table_health": quality.table_health_report, "key_violations": quality.check_unique_keys,
    "orphans": quality.check_references, "rule_violations": quality.check_values,
    "trending_backtest": trending.model_backtest, "daily_growth": feeds.creator_daily_stats,
    "active_users": feeds.active_users_daily, "order_receipts": ledger.order_receipts,
    "ledger_corrections": ledger.ledger_corrections, "profile_check": quality.creator_profile_check,
    "request_intake": quality.request_intake, "request_rejects": quality.request_rejects_by_reason,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelyard", description="Run a reelyard job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet for every table")
    run.add_argument("--out", help="new folder to write the result to, as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:24s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
