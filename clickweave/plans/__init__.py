"""Jobs that keep warehouse tables up to date: daily loads, backfills, late-arriving data merges and erasure."""
