"""Sources and sinks: table folders, landing files, published tables."""
