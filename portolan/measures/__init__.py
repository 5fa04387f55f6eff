"""Per-period measures of comparative advantage, trade shares and country proximity."""
