"""Output sinks for jobs: append-only logs, keyed tables and topics."""
