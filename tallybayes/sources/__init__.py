"""Sources and sinks: corpus listings and directories, the legacy text layouts, message streams."""
