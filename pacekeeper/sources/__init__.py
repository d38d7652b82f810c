"""Sources: recorded tables, saved JSON Lines files and the live activity API."""
