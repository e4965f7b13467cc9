"""DataFrame-in, DataFrame-out operators: ranking, engagement, trending, feeds, ledger, changes, quality."""
