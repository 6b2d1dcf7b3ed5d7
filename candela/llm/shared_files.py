"""Files that tasks write to and read from the shared folder, for formats that Spark has no writer for."""

from __future__ import annotations

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def create(path: str):
    """A stream to a new file at a local path or a URI; the folder is made where needed."""
    system, place = _resolve(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place)


def read(path: str):
    """A stream from a file, read from its start to its end."""
    system, place = _resolve(path)
    return system.open_input_stream(place)


def search(path: str):
    """A file that can be read from any place."""
    system, place = _resolve(path)
    return system.open_input_file(place)
