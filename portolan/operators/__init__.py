"""Generic DataFrame operators with no trade-specific logic."""
