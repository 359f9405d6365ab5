"""Column expressions for text, timestamps, locations, strict JSON parsing and emotion metrics."""
