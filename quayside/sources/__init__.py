"""Sources and sinks: landing areas, sidecars, dated snapshots and audit reports."""
