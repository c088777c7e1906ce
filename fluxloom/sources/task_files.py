"""Direct file writes from tasks to a mounted directory, for outputs where Spark's writers are slow.

Each file is named by partition ID and only becomes visible once complete, so a retried task overwrites its own output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import BinaryIO

from pyspark import TaskContext


@contextmanager
def task_file(folder: Path, suffix: str) -> Iterator[BinaryIO]:
    """Open a unique hidden temporary file and rename it to the current task's part file on success."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid.uuid4().hex}.tmp"
    with temp_path.open("wb") as file:
        yield file
    temp_path.replace(folder / f"part-{TaskContext.get().partitionId():05d}.{suffix}")
