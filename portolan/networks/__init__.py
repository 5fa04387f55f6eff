"""Country networks built from the proximity measures."""
