"""Structured Streaming jobs: inputs arrive as files in a landing folder and are folded
into stored tables. Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off; each run processes what has arrived
(``availableNow``) and returns the stored result."""
