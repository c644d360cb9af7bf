"""Read-only analyses of notices, feeds and failures."""
