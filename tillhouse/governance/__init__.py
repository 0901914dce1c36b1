"""Data governance: key integrity, freshness, job logs, PII, labels, replication and access control."""
