"""Jobs that identify unused volumes and snapshots that still incur costs."""
