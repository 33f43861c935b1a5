"""Structured Streaming jobs and the incremental extract.

Streams read the landed Parquet tables as file streams. Each job checkpoints
to a folder under the cluster's checkpoint directory, so a restart resumes
from the last committed micro-batch without losing or repeating output.
"""
