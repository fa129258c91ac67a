"""Incremental, restartable versions of the lake's steps (Structured Streaming).

Each job reads landed batches as a file stream, processes what has arrived
(``availableNow`` trigger) and stops; run again later, it resumes from its checkpoint.
Results are written per micro-batch into a partition named after the batch id with
dynamic partition overwrite, so a micro-batch replayed after a failure replaces its own
output instead of adding to it.
"""
