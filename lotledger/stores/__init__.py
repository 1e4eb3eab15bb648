"""Tables that persist between runs and are updated incrementally."""
