"""Input schemas and parsers that convert raw payloads into typed records."""
