"""Sales reporting: store metrics, product rollups and calendar measures."""
