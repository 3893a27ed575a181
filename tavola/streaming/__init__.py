"""Structured Streaming jobs: exactly-once ingestion and continuously maintained reports.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and restarted with the same folder without losing or repeating
rows.  No job uses a watermark to drop late rows: order and courier rows may
arrive days late and are still counted.
"""
