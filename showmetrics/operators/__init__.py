"""Per-show DataFrame operators; every window and join is keyed by show or export."""
