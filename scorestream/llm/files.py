"""Bytes in tasks: files in the shared store by path or URI, and long texts in blocks."""

from __future__ import annotations

from collections.abc import Iterator

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":/", ":///", 1))


def open_output(path: str):
    """A new file at ``path``, whose folder is made if need be."""
    store, name = _located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def open_input(path: str):
    """The file at ``path`` as a stream of bytes."""
    store, name = _located(path)
    return store.open_input_stream(name, compression=None)


def open_random(path: str):
    """The file at ``path``, of which any part can be read."""
    store, name = _located(path)
    return store.open_input_file(name)


def translated(text: bytes, table: bytes, block: int = 1 << 22) -> Iterator[bytes]:
    """``text`` translated by ``table``, in parts of about ``block`` bytes that end after a blank."""
    start = 0
    while start < len(text):
        end = start + block
        part = text[start:end].translate(table)
        while end < len(text) and part[-1] != 32:  # a word goes on
            more = text[end : end + 4096].translate(table)
            blank = more.find(32) + 1 or len(more)
            part, end = part + more[:blank], end + blank
        yield part
        start = end
