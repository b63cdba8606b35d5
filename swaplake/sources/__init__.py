"""Sources and sinks: stored tables, the label file, API responses, CSV exports."""
