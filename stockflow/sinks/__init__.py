"""Tables with atomic commits, their write operations, and the run log."""
