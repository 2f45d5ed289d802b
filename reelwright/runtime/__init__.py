"""Session settings, shared storage and staging of intermediate results."""
