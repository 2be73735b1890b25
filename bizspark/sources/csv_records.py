"""Splitting delimited text into records, with bad records reported instead of dropped.

A helper of the task that reads an upload. Python's compiled CSV reader does the parsing;
this adds what an upload report needs: the line a record starts on, and what is wrong with it.
Rules: the first record is the header; a field may be wrapped in double quotes, a doubled
quote inside is one quote character, and delimiters and line breaks inside quotes are data;
lines end with LF (a CR before it is dropped); a line holding only white space isn't a
record. A record is bad when its field count differs from the header's or when a quote is
still open at the end of the text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

BOM = "﻿"
LONE_RETURN = re.compile(r"\r(?!\n)")


def _unused(text: str) -> Iterator[str]:
    """Characters for private use that a text doesn't contain."""
    return (c for c in map(chr, range(0xE000, 0xF900)) if c not in text)


def split_records(text: str, delimiter: str) -> Iterator[tuple[int, list[str], bool]]:
    """Yield (starting line number, fields, closed) for every non-blank record."""
    csv.field_size_limit(sys.maxsize)
    text = text.removeprefix(BOM)
    stand_ins = _unused(text)
    # A last line of its own shows whether a quote is still open: then it ends up inside a field.
    end, lone = next(stand_ins), next(stand_ins)
    # The reader would take a return within a line for a line break.
    text, returns = LONE_RETURN.subn(lone, f"{text}\n")
    line = ""

    def lines() -> Iterator[str]:
        nonlocal line
        for line in io.StringIO(text + end, newline="\n"):
            yield line

    reader, start = csv.reader(lines(), delimiter=delimiter), 1
    for fields in reader:
        closed = not fields or not fields[-1].endswith(end)
        if fields == [end]:
            return
        if not closed:
            fields[-1] = fields[-1].removesuffix(f"\n{end}")
        if len(fields) > 1 or line.replace(lone, " ").strip():
            yield start, [f.replace(lone, "\r") for f in fields] if returns else fields, closed
        start = reader.line_num + 1


def parse_file(text: str, delimiter: str) -> tuple[list[str], Iterator[tuple[int, list[str], str | None]]]:
    """Header and (line, fields, problem) for every record after it; problem is None when good.

    Records are parsed as they are taken, so a large file is never held as fields as a whole.
    """
    records = split_records(text, delimiter)
    header = next(records, (1, [], True))[1]

    def judged() -> Iterator[tuple[int, list[str], str | None]]:
        for start, fields, closed in records:
            wrong = None if len(fields) == len(header) else f"expected {len(header)} fields, found {len(fields)}"
            yield start, fields, wrong if closed else "unclosed_quote"
    return header, judged()
