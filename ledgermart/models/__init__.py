"""Models trained on audited data: categories, segments, quarantine flags, repeat purchases, sales."""
