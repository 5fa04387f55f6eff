"""Tables updated incrementally from streams of reports, API calls and flows."""
