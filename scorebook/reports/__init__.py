"""Reports on players and teams, computed from the logs and dimensions."""
