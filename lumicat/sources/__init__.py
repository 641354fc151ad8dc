"""Sources and sinks: catalog database, table folders, label files, file stores."""
