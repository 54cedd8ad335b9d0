"""Build a star schema of plays from a music app's event log and song catalogue."""
