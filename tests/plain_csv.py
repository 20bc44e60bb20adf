"""A plain character-by-character parser of fully quoted CSV, used to check the Spark job."""

from __future__ import annotations


def parse_file(lines: list[tuple[int, str]], n_fields: int = 5):
    """``lines`` are ``(line_no, text)`` in order. Returns ``(loaded, rejected)``.

    loaded: ``(line_no, fields)`` for good records after the header;
    rejected: line numbers of rejected records after the header. A record ends
    with the line on which it becomes invalid.
    """
    rows = []
    for k, (no, text) in enumerate(lines):
        if k == 0 and text.startswith("﻿"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        rows.append((no, text))
    records = []
    i = 0
    while i < len(rows):
        start, line = rows[i]
        if line == "":
            i += 1
            continue
        fields: list = []
        valid = True
        pos = 0
        while True:
            if pos < len(line) and line[pos] == '"':
                pos += 1
                val = []
                closed = False
                while True:
                    if pos >= len(line):
                        if i + 1 >= len(rows):
                            break
                        i += 1
                        line = rows[i][1]
                        pos = 0
                        val.append("\n")
                        continue
                    ch = line[pos]
                    if ch == '"':
                        if pos + 1 < len(line) and line[pos + 1] == '"':
                            val.append('"')
                            pos += 2
                            continue
                        pos += 1
                        closed = True
                        break
                    val.append(ch)
                    pos += 1
                if not closed:
                    valid = False
                    break
                fields.append("".join(val))
                if pos >= len(line):
                    break
                if line[pos] == ",":
                    if len(fields) == n_fields:
                        valid = False
                        break
                    pos += 1
                    if pos >= len(line):
                        fields.append(None)
                        break
                    continue
                valid = False
                break
            j = line.find(",", pos)
            if j == -1:
                fields.append(line[pos:] or None)
                break
            fields.append(line[pos:j] or None)
            if len(fields) == n_fields:
                valid = False
                break
            pos = j + 1
            if pos >= len(line):
                fields.append(None)
                break
        records.append((start, fields if valid else None))
        i += 1
    loaded, rejected = [], []
    for start, fields in records[1:]:
        if fields is not None and len(fields) == n_fields:
            loaded.append((start, tuple(fields)))
        else:
            rejected.append(start)
    return loaded, rejected
