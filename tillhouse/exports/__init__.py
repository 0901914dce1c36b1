"""Load, correct, audit and archive the stores' daily CSV exports."""
