"""What the text operators share: shipping the package, files, tokenizers."""

from __future__ import annotations

import functools
import os
import re
import shutil
import tempfile
from array import array

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.sources.writers import stored as stored

#: Unicode white space, as the tokenizers' split patterns understand ``\s``.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches of text that byte-level and word-level tokenizers encode on their own.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Chunks a worker remembers; a fuller memory is emptied and refilled.
_REMEMBERED = 1_200_000

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        home = os.path.dirname(os.path.dirname(os.path.abspath(tillroll.__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="tillroll-package-"), "tillroll")
        context.addPyFile(shutil.make_archive(archive, "zip", home, "tillroll"))
        _shipped.add(context.applicationId)


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """Marks a stored table for broadcast if it has few rows; else Spark joins as it sees fit."""
    return F.broadcast(df) if df.count() <= rows else df


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a folder's URI or path names."""
    return fs.FileSystem.from_uri(uri)


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """A string column as Python strings, null as the empty text."""
    return [x or "" for x in column.to_pylist()]


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` file, each distinct chunk once.

    The split patterns of these tokenizers never join text across the chunks,
    so a text's ids are its chunks' ids in a row. Words repeat, so most chunks
    come from memory. Strings that look like special tokens are plain text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    @property
    def size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        chunked = [_CHUNK.findall(x) for x in texts]
        new = set().union(*chunked).difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known.clear()
            new = set().union(*chunked)
        new = list(new)
        for chunk, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self._known[chunk] = array("I", found.ids).tobytes()
        known = self._known.__getitem__
        return [b"".join(map(known, x)) for x in chunked]


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker, kept from task to task."""
    return TextEncoder(path)


def forget_encoders() -> None:
    """Frees the words that a Python worker remembers from earlier tasks, for work that needs no encoder."""
    text_encoder.cache_clear()
