"""Column-level building blocks: text preparation, record ids and JSON rules."""
