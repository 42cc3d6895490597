"""Dashboard reports over the star schema, computed from cleaned lines."""
