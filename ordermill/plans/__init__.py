"""Jobs that combine operators and write their results (snapshots, bundles, replays)."""
