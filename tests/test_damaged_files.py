"""CSV files with quotes that never close, and text files of unknown encoding."""

import random
from tablewash.sources import text_files


def read_record(lines, first):
    """Fields of the record that starts on a line and how many lines it covers; None if its quotes are damaged."""
    text, at, fields = "\n".join(lines[first:]), 0, []
    while True:
        if text[at:at + 1] == '"':
            at, value = at + 1, ""
            while text[at:at + 1] != '"' or text[at:at + 2] == '""':
                if at >= len(text):
                    return None
                value += text[at]
                at += 2 if text[at] == '"' else 1
            at += 1
        else:
            end = min(k for k in (text.find(",", at), text.find("\n", at), len(text)) if k >= 0)
            value, at = text[at:end], end
        fields.append(value)
        if text[at:at + 1] not in ("", ",", "\n"):
            return None
        if text[at:at + 1] != ",":
            return fields, text[:at].count("\n") + 1
        at += 1


def read_file(lines):
    out, at = {}, 0
    while at < len(lines):
        if lines[at]:
            found = read_record(lines, at)
            out[at + 1] = found or (None, 1)
            at += found[1] if found else 1
        else:
            at += 1
    return out


def test_files_of_any_encoding_read_alike(spark, tmp_path):
    text = "姓名,城市\r\n王芳, 北京 \n\nZoë,Köln\n"
    files = {"utf8": (text.encode(), "UTF-8"), "marked": (b"\xef\xbb\xbf" + text.encode(), "UTF-8"),
             "little": (b"\xff\xfe" + text.encode("utf-16-le"), "UTF-16"), "big": (b"\xfe\xff" + text.encode("utf-16-be"), "UTF-16"),
             "gb": (text.encode("gb18030"), "GB18030")}
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "ascii").write_bytes(b"a,b")
    (tmp_path / "broken").write_bytes(b"\xff\xff\xff")
    rows = {}
    for r in text_files.read_lines(spark.read.format("binaryFile").load(str(tmp_path))).orderBy("line_no").collect():
        rows.setdefault(r.file_path.rsplit("/", 1)[-1], []).append((r.line_no, r.line, r.encoding))
    for name, (_, encoding) in files.items():
        assert rows[name] == [(k + 1, line, encoding) for k, line in enumerate(text.split("\n"))], name
    assert rows["ascii"] == [(1, "a,b", "UTF-8")] and text_files.decoded(b"") == ("", "UTF-8")
    assert rows["broken"] == [(1, None, None)]
