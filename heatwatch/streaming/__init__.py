"""Structured Streaming forms of the ingestion and heat jobs.

Raw lines arrive as files in a landing folder; every job reads them with readStream, keeps its
progress in a checkpoint folder and writes to a sink folder, so a stopped job restarted on the
same checkpoint neither loses nor repeats lines. Jobs that judge readings on time (delivered at
most `lateness` after their hour) put an event-time watermark of that lateness on the reading
hour: no on-time reading is ever behind the watermark, and state older than it is dropped.
"""
