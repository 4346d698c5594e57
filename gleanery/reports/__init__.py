"""Read-only DataFrame reports on the harvest, downloads and catalogue."""
