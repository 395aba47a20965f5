"""Text files whose encoding nobody noted, read as lines.

The encoding is judged from the bytes of each file: a byte-order mark means
UTF-16, valid UTF-8 is UTF-8, and what remains is tried as GB18030, which also
covers GBK and GB2312.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Name of each encoding with Python's codec for it, in the order in which they are tried.
ENCODINGS = {"UTF-16": "utf-16", "UTF-8": "utf-8-sig", "GB18030": "gb18030"}
_MARKS_OF_UTF16 = b"\xff\xfe", b"\xfe\xff"
#: Lines handed on at once.
_LINES = 10_000


def decoded(content: bytes) -> tuple[str | None, str | None]:
    """Text and encoding of a file, the byte-order mark removed; two Nones if no encoding fits."""
    for name, codec in ENCODINGS.items():
        if name == "UTF-16" and not content.startswith(_MARKS_OF_UTF16):
            continue
        try:
            return content.decode(codec), name
        except UnicodeDecodeError:
            pass
    return None, None


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            text, encoding = decoded(content.as_py() or b"")
            lines = [None] if text is None else text.split("\n")
            for at in range(0, len(lines), _LINES):
                part = lines[at:at + _LINES]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(part), pa.string()), pa.array(range(at + 1, at + 1 + len(part)), pa.int64()),
                     pa.array(part, pa.string()), pa.array([encoding] * len(part), pa.string())],
                    names=["file_path", "line_no", "line", "encoding"])


def read_lines(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(file_path, line_no, line, encoding)`` of files given as bytes, as ``spark.read.format("binaryFile")`` loads them.

    Only a line feed ends a line; everything else in it is kept as it is, and a
    last line without text counts.  A file that fits no encoding gives one row
    without line and encoding, so that it can be set aside.  One task reads a
    file whole; Spark leaves out files of no bytes.
    """
    return files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content")).mapInArrow(
        _lines, "file_path string, line_no long, line string, encoding string")
