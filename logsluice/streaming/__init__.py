"""Running streaming queries: checkpoints, per-batch sinks and offset commits."""

from logsluice.streaming.runner import (
    CommitLog,
    drain,
    positioned_ingest,
)

__all__ = ["CommitLog", "drain", "positioned_ingest"]
