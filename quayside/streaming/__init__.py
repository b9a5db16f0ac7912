"""Structured Streaming jobs over landing lines.

Each job takes an archive from :meth:`LandingArchive.open_stream`, or a landing folder, and a target
folder that holds both its output and its checkpoint. Each call processes the lines that have
arrived since the previous call, in size-bounded micro-batches, and returns the stored result; a
scheduler can call it as often as needed. Output is exactly-once: a job can be stopped at any point
without losing or duplicating rows.

No watermarks are used. Files can arrive weeks late and dates can be centuries in the future, yet
every line must be processed, including lines that arrive before their file is in the file listing.
"""
