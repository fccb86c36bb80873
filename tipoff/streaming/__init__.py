"""Structured Streaming jobs that keep stored results current.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder, and runs with ``trigger(availableNow=True)``: a run takes
in the files landed since the previous run and stops.  Stopping and
restarting at any point resumes from the checkpoint without loss or
double counting.

Jobs that replace rows write each micro-batch to its own ``batch_id=<n>``
folder with an overwrite of exactly that folder, so a micro-batch that is
re-executed after a failure rewrites the same files instead of adding to
them.  Keyed results are kept as a compacted current table per batch (the
previous one with the changed keys replaced), so reads touch one version.
"""
