"""Plain-Python versions of queries that SQL does not state easily."""

from __future__ import annotations

import csv
import re

from cardrisk.schema import RAW_COLUMNS, RAW_SCHEMA

_DOUBLE = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\Z")
_INT = re.compile(r"[+-]?\d+\Z")


def parse_exports(lines: list[tuple[str, int, str]]) -> tuple[list[dict], list[tuple[str, int]]]:
    """Accepted rows and malformed (file, line) pairs, with Python's csv module."""
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    by_file: dict[str, list[tuple[int, str]]] = {}
    for fn, ln, text in lines:
        by_file.setdefault(fn, []).append((ln, text))
    rows, bad = [], []
    for fn, items in by_file.items():
        header = None
        names: list[str] = []
        for ln, text in sorted(items):
            t = text
            if ln == 1 and t.startswith("﻿"):
                t = t[1:]
            if t.endswith("\r"):
                t = t[:-1]
            if ln == 1:
                header, names = t, t.split(",")
                continue
            if t.strip() == "" or t == header:
                continue
            if t.count('"') % 2 == 1:
                bad.append((fn, ln))
                continue
            fields = next(csv.reader([t]))
            if len(fields) != len(names):
                bad.append((fn, ln))
                continue
            rec = {"file_name": fn, "line_number": ln}
            ok = True
            for c in RAW_COLUMNS:
                v = fields[names.index(c)] if c in names else None
                v = None if v == "" else v
                if v is not None and types[c] == "double":
                    ok = ok and bool(_DOUBLE.match(v))
                    v = float(v) if ok else v
                elif v is not None and types[c] in ("bigint", "int"):
                    ok = ok and bool(_INT.match(v))
                    v = int(v) if ok else v
                rec[c] = v
            if ok:
                rows.append(rec)
            else:
                bad.append((fn, ln))
    return rows, bad


def components(edges: list[tuple[str, str]]) -> dict[str, tuple[str, int, int]]:
    """customer -> (least customer id of its component, customers, merchants)."""
    parent: dict[tuple[str, str], tuple[str, str]] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, m in edges:
        a, b = find(("c", c)), find(("m", m))
        if a != b:
            parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        custs = sorted(n[1] for n in members if n[0] == "c")
        mers = [n for n in members if n[0] == "m"]
        for c in custs:
            out[c] = (custs[0], len(custs), len(mers))
    return out
