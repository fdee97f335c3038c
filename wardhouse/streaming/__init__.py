"""Structured Streaming jobs that ingest files from landing folders.

Each run processes the files that have arrived since the previous run and then stops. Checkpoints
are stored next to the output, so a failed run neither loses nor duplicates data. Rows may arrive
out of order and arbitrarily late, so no job uses a watermark.
"""
