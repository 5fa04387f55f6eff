"""Download tracking: request planning, response landing and completeness checks."""
