"""Column-level building blocks: hashing, business rules and text parsing."""
