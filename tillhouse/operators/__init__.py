"""Generic DataFrame operators shared across jobs, with no grocery-specific logic."""
