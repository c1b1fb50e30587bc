"""Sources and sinks: input tables, raw tables, landing files and written tables."""
