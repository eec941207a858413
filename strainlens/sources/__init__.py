"""Sources and sinks: input tables, file storage, sequence formats, stored tables and sheets."""
