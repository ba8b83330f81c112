"""Writes small CSV snapshot files in the landing layout for tests."""

from __future__ import annotations

import os

HEADER = ["Brand", "Model", "Color", "Memory", "Storage", "Rating", "Selling_Price", "Original_Price"]


def field(value):
    if value is None:
        return ""
    if value == "" or any(ch in value for ch in ',"\r\n'):
        return '"' + value.replace('"', '""') + '"'
    return value


def write_snapshot_file(root: str, date: str, name: str, rows, mtime: float | None = None) -> str:
    folder = os.path.join(root, "mobiles", f"snapshot_date={date}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    lines = [",".join(HEADER)] + [",".join(field(v) for v in row) for row in rows]
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join(lines) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return f"mobiles/snapshot_date={date}/{name}"
