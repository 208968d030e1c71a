"""Sources and sinks: declared-schema reads, JDBC range scans, label text, score tables, CSV and quarantine."""
