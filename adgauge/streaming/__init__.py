"""Tables updated incrementally by Structured Streaming as new data and corrections arrive."""
