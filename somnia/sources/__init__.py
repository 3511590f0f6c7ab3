"""Sources and sinks: tables, CSV, JSON-lines, message streams and models."""
