"""End-to-end jobs composing sources, operators and writes."""
