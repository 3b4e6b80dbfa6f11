"""Fault injection helpers that simulate cluster failures."""

import shutil
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table


def delete_last_checkpoint_commits(warehouse_dir: str) -> None:
    """Simulate each stream crashing after writing its last batch but before committing it."""
    commit_dirs = list(Path(warehouse_dir).glob("_checkpoints/*/commits"))
    assert commit_dirs, "no stream has run"
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def simulate_interrupted_merge(warehouse: ParquetWarehouse, table: Table) -> None:
    """Simulate a crash between dropping an old partition and adding its replacement."""
    (marker_file,) = Path(warehouse.path(table.journal)).glob("*/_APPLIED")
    marker_file.rename(marker_file.with_name("_PENDING"))
    shutil.rmtree(max(Path(warehouse.path(table)).glob("partition_*")))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return df.mapInArrow(yield_then_fail_once, df.schema)
