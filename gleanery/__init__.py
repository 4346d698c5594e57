"""Spark jobs that turn landed research-repository responses into a catalogue of datasets and their files."""

__version__ = "0.1.0"
