"""NumPy arrays as files in a folder that all workers share, read by memory mapping."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from yearcast.session import new_work_dir


def new_array_folder(spark: SparkSession, label: str) -> str:
    """The URI of a fresh folder for arrays under the shared folder."""
    folder = new_work_dir(spark, label)
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write ``values`` in one move, so that repeated attempts leave one whole file."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(pa.py_buffer(np.ascontiguousarray(values)))
    system.move(draft, f"{path}/{name}")


def read_array(folder: str, name: str, kind: type) -> np.ndarray:
    """The array of :func:`write_array`: mapped from a mounted folder, else loaded."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with system.open_input_file(path) as stored:
        return np.frombuffer(stored.read(), dtype=kind)
