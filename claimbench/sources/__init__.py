"""Table scans, label sheets, manifests and result sinks."""
