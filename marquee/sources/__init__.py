"""Sources and sinks: stored tables, raw files, CSV lookups and remote documents."""
