"""Sources and sinks: table scans, API responses, the topic, snapshot files."""
