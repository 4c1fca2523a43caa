"""Sources and sinks: table scans, landed-payload parsers and table writers."""
