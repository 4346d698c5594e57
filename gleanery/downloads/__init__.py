"""Determine download outcomes from the attempt log and the download folder."""
