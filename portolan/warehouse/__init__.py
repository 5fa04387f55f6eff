"""The country and product dimensions and the flow fact table that all analyses build on."""
