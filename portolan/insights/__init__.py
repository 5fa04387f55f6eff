"""Additional analyses of countries' current and potential exports."""
