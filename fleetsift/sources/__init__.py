"""Sources and sinks: input tables, the metric server, CSV interchange files and stored tables."""
