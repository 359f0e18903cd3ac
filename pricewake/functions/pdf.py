"""The text that PDF files show, and readable text of other documents, for use inside tasks."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

STREAM = re.compile(rb"(?<!end)stream\r?\n")
TAG = re.compile(r"<[^>]*>")
BLANKS = re.compile(r"[ \t\n\x0b\f\r]+")
# Names, numbers and operators; strings, arrays and inline images are handled by their first character.
TOKEN = re.compile(rb"[\s\0]*(?:%[^\r\n]*[\s\0]*)*(\(|<<|>>|<[0-9A-Fa-f\s]*>|[\[\]{}]|/?[^\s\0()<>\[\]{}/%]+|.)", re.S)
PLAIN = re.compile(rb"[^()\\]*")
ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
WORD_GAP = 200  # thousandths of the font size; wider gaps inside a line part words


def inflated(data: bytes, start: int, end: int) -> tuple[bytes, int]:
    """The compressed stream from ``start`` on and where it ends; ``end`` is the first end mark, which data may hold too."""
    reader, out, at = zlib.decompressobj(), [], start
    try:
        while not reader.eof and at < len(data):
            out.append(reader.decompress(data[at:end]))
            at, following = end, data.find(b"endstream", end + 9)
            end = following if following >= 0 else len(data)
    except zlib.error:
        pass  # what came before the damage stays readable
    return b"".join(out), at


def streams(data: bytes) -> Iterator[bytes]:
    """The decompressed streams of a PDF, pictures left out, in file order."""
    at = 0
    while found := STREAM.search(data, at):
        head = data[max(data.rfind(b"obj", at, found.start()), at):found.start()]
        end = data.find(b"endstream", found.end())
        end = end if end >= 0 else len(data)
        body, at = inflated(data, found.end(), end) if b"FlateDecode" in head else (data[found.end():end], end)
        if not re.search(rb"/Subtype\s*/Image", head):
            yield body


def literal(data: bytes, at: int) -> tuple[bytes, int]:
    """The string whose opening bracket ends at ``at``, and where it ends."""
    out, depth = [], 1
    while at < len(data):
        run = PLAIN.match(data, at)
        out.append(run[0])
        at = run.end() + 1
        mark = data[at - 1:at]
        if mark == b"\\":
            octal = re.compile(rb"[0-7]{1,3}").match(data, at)
            if octal:
                out.append(bytes([int(octal[0], 8) & 255]))
                at = octal.end()
            else:
                follows = data[at:at + 2] if data[at:at + 2] == b"\r\n" else data[at:at + 1]
                out.append(b"" if follows in (b"\r\n", b"\n", b"\r") else ESCAPES.get(follows, follows))
                at += len(follows)
            continue
        depth += (mark == b"(") - (mark == b")")
        if not depth:
            break
        out.append(mark)
    return b"".join(out), at


def decoded(string: bytes) -> str:
    if string[:2] in (b"\xfe\xff", b"\xff\xfe"):
        return string.decode("utf-16", "ignore")
    return string.decode("utf-8", "ignore")


def shown(stream: bytes) -> Iterator[str]:
    """The strings that a content stream shows."""
    at, waiting = 0, []
    while token := TOKEN.match(stream, at):
        at, mark = token.end(), token[1]
        if mark == b"(":
            string, at = literal(stream, at)
            waiting.append(string)
        elif mark[:1] == b"<" and mark[-1:] == b">" and mark != b"<<":
            digits = re.sub(rb"\s", b"", mark[1:-1])
            waiting.append(bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode()))
        elif mark in (b"Tj", b"TJ", b"'", b'"'):
            if waiting:
                yield decoded(b"".join(waiting))
            waiting = []
        elif mark[:1] == b"-" and waiting and mark[1:].replace(b".", b"", 1).isdigit():
            if float(mark[1:]) >= WORD_GAP:
                waiting.append(b" ")
        elif mark[:1].isalpha():
            waiting = []


def document_text(content: bytes | None) -> str:
    """Readable text of a document: what a PDF shows, else lenient UTF-8 without tags; blanks collapsed."""
    content = content or b""
    text = ""
    if content.startswith(b"%PDF"):
        text = " ".join(s for stream in streams(content) for s in shown(stream))
    if not BLANKS.sub("", text):
        text = TAG.sub(" ", content.decode("utf-8", "ignore"))
    return BLANKS.sub(" ", text).strip(" ")
