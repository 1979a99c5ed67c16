"""Output sinks: tables, batch logs, search indexes and the monitor. Sinks never delete files."""
