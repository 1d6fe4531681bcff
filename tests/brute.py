"""Row-by-row versions of the ingest rules, written with plain Python.

They restate the rules field by field, independently of the Spark column
expressions, so the tests can compare whole tables against them.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np

_NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def low_trim(s: str) -> str:
    """Remove leading and trailing characters at or below U+0020."""
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def is_number(field: str) -> bool:
    return _NUM.fullmatch(low_trim(field)) is not None


def is_blank(s: str) -> bool:
    return all(ord(c) <= 0x20 for c in s)


def split_fields(value: str, sep: str = ",") -> list[str]:
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def as_float32(field: str) -> float:
    return float(np.float32(float(low_trim(field))))


def trunc_fits_int(f: float) -> bool:
    if not np.isfinite(f):
        return False
    t = int(f)
    return INT_MIN <= t <= INT_MAX


def song_line(value: str):
    """``(year, features, reason)``; reason is None when the line is valid."""
    if is_blank(value):
        return None, None, "empty"
    fields = split_fields(value)
    if not fields or not all(is_number(f) for f in fields):
        return None, None, "bad_field"
    y = as_float32(fields[0])
    if not trunc_fits_int(y):
        return None, None, "year_range"
    return int(y), [as_float32(f) for f in fields[1:4]], None


def scoring_line(value: str):
    """``(year, features)`` for a valid scoring line, else None."""
    fields = split_fields(value)
    if len(fields) < 4 or not all(is_number(f) for f in fields[1:]):
        return None
    first = fields[0]
    if is_blank(first):
        year = None
    elif is_number(first):
        y = as_float32(first)
        if not trunc_fits_int(y):
            return None
        year = int(y)
    else:
        return None
    return year, [float(low_trim(f)) for f in fields[1:4]]


_INT = re.compile(r"[+-]?[0-9]+")


def int_literal(s: str) -> int | None:
    if _INT.fullmatch(s) is None:
        return None
    v = int(s)
    return v if INT_MIN <= v <= INT_MAX else None


def bank_line(value: str):
    """``('header', None)``, ``('valid', row)`` or ``('invalid', reason)``."""
    fields = value.split(";")
    if fields[0] == '"age"':
        return "header", None
    if is_blank(value):
        return "invalid", "empty"
    if len(fields) < 6:
        return "invalid", "short"
    age = int_literal(fields[0])
    if age is None:
        return "invalid", "bad_age"
    balance = int_literal(fields[5].replace('"', ""))
    if balance is None:
        return "invalid", "bad_balance"
    unq = [f.replace('"', "") for f in fields[1:4]]
    return "valid", (age, unq[0], unq[1], unq[2], balance)


def keyed_hash(prefix: str, key: int) -> int:
    return int(hashlib.md5(f"{prefix}{key}".encode()).hexdigest()[:8], 16)


class Songs:
    """Prepared rows of a song table as arrays: the split, labels, and the first ``width`` fields after the year."""

    def __init__(self, lines, width: int = 3):
        texts = {r["line_id"]: r["value"] for r in lines.select("line_id", "value").collect()}
        valid = {i: split_fields(v) for i, v in texts.items() if song_line(v)[2] is None}
        self.min_year = min(song_line(texts[i])[0] for i in valid)
        rows = [(i, [float(low_trim(f)) for f in fields[: width + 1]]) for i, fields in valid.items() if len(fields) > width]
        self.ids = np.array([i for i, _ in rows])
        self.y = np.array([f[0] for _, f in rows]) - self.min_year
        self.x = np.array([f[1:] for _, f in rows])
        self.train = np.array([keyed_hash("split:1:", i) < 0.8 * 2**32 for i in self.ids])
        self.fold = np.array([keyed_hash("fold:1:", i) % 10 for i in self.ids])


def elastic_net(x: np.ndarray, y: np.ndarray, reg: float = 0.1, share: float = 0.1, steps: int = 5000) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps on standardised features."""
    sd, sy = x.std(axis=0), y.std()
    used = sd > 0
    w = np.zeros(x.shape[1])
    if used.any() and sy > 0:
        z = (x[:, used] - x[:, used].mean(axis=0)) / sd[used]
        gram, pull = z.T @ z / len(y), z.T @ (y - y.mean()) / len(y)
        ridge, lasso = reg * (1 - share) / sy, reg * share
        rate = 1 / (np.linalg.eigvalsh(gram).max() + ridge)
        v = ahead = np.zeros(used.sum())
        t = 1.0
        for _ in range(steps):
            step = ahead - rate * (gram @ ahead - pull + ridge * ahead)
            new = np.sign(step) * np.maximum(np.abs(step) - rate * lasso, 0)
            t, before = (1 + math.sqrt(1 + 4 * t * t)) / 2, t
            ahead = new + (before - 1) / t * (new - v)
            if np.abs(new - v).max() < 1e-14:
                break
            v = new
        w[used] = new / sd[used]
    return w, float(y.mean() - x.mean(axis=0) @ w)


def rmse(x: np.ndarray, y: np.ndarray, model: tuple[np.ndarray, float]) -> float:
    return float(np.sqrt(np.mean((y - x @ model[0] - model[1]) ** 2)))
