"""Batch jobs that write to an archive. Each can be safely interrupted at any point and restarted."""
