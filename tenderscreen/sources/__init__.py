"""Sources and sinks: raw file directories, export formats, warehouse tables and reports."""
