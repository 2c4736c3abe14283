"""Change tracking for the batch plan: edits, snapshots, merges and history."""
