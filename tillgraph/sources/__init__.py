"""Sources and sinks: data folders, CSV exports, workbooks and the graph store."""
