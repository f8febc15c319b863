"""Monitor the shuffle files written by the local test session."""

import os
from contextlib import contextmanager, suppress
from glob import glob
from threading import Event, Thread


@contextmanager
def shuffle_files(spark):
    """Yield a dict of path to size in bytes for shuffle files written in the block, complete on exit."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    patterns = [
        f"{local_dir}/*/shuffle_*.data" for local_dir in disk_manager.localDirsString()
    ]

    def list_files():
        return {path for pattern in patterns for path in glob(pattern)}

    def record_sizes():
        for path in list_files() - existing_files:
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)

    def poll():
        while not stop_event.wait(0.1):
            record_sizes()

    existing_files = list_files()
    sizes = {}
    stop_event = Event()
    poll_thread = Thread(target=poll)
    poll_thread.start()
    try:
        yield sizes
    finally:
        stop_event.set()
        poll_thread.join()
        record_sizes()
