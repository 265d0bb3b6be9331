"""Safe writes on plain files: table commits, exactly-once appends and shared scratch space."""
