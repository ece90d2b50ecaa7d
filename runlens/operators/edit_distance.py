"""The nearest of many texts by edit distance, found without measuring most of them.

An edit changes one character and at most two pairs of neighbouring characters. So the characters and
pairs that two texts share bound their distance from below, and matrix products count them for
thousands of texts at once. Only texts whose bound is not above the best distance known are measured.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

KINDS = (64, 256)  # of characters and of pairs; different ones that count as equal only lower the bound
AT_ONCE = 128  # texts whose shared characters are counted together, or whose distances are measured together
FIRST = 8  # texts measured for a first bound


def distances(text: str, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Edit distances from a text to others, given as rows of code points and their lengths."""
    places = np.arange(others.shape[1] + 1, dtype=np.int32)
    row = np.tile(places, (len(others), 1))
    for i, character in enumerate(text, 1):
        after = np.full_like(row, i)
        after[:, 1:] = np.minimum(row[:, :-1] + (others != ord(character)), row[:, 1:] + 1)
        row = np.minimum.accumulate(after - places, axis=1) + places  # insertions
    return row[np.arange(len(others)), lengths]


def _parts(text: str, size: int) -> list[tuple[int, int]]:
    """Kinds of the characters or pairs of a text, each with its number among equal ones."""
    codes, seen, found = list(map(ord, text)), Counter(), []
    for at in range(len(codes) - size + 1):
        kind = (codes[at] if size == 1 else codes[at] * 31 + codes[at + 1]) % KINDS[size - 1]
        seen[kind] += 1
        found.append((kind, seen[kind]))
    return found


def _matrix(parts: list[list[tuple[int, int]]], columns: dict[tuple[int, int], int]) -> np.ndarray:
    matrix = np.zeros((len(parts), len(columns)), np.float32)
    for row, found in enumerate(parts):
        matrix[row, [columns[p] for p in found if p in columns]] = 1
    return matrix


def nearest(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """For each text (form, distance, name), the nearest known one (form, name), ties to the smallest name.

    With a distance and name given, only a better known text is returned. Without, the known texts that share
    most pairs are measured, which gives a good first bound.
    """
    known = known.sort_values("name")
    forms, names = known["form"].tolist(), known["name"].tolist()
    lengths = np.array([len(f) for f in forms], np.int32)
    codes = np.zeros((len(forms), lengths.max(initial=0)), np.int32)
    for row, form in enumerate(forms):
        codes[row, :len(form)] = list(map(ord, form))
    kinds = []
    for size in (1, 2):
        parts = [_parts(f, size) for f in forms]
        columns = {p: i for i, p in enumerate({p for found in parts for p in found})}
        kinds.append((size, columns, _matrix(parts, columns).T))

    found = []
    for start in range(0, len(texts) if forms else 0, AT_ONCE):
        part = texts.iloc[start:start + AT_ONCE]
        longer = np.maximum(part["form"].str.len().to_numpy(np.float32)[:, None], lengths)
        apart = [longer - size + 1 - _matrix([_parts(f, size) for f in part["form"]], columns) @ matrix
                 for size, columns, matrix in kinds]
        least = np.maximum(apart[0], np.ceil(apart[1] / 2))
        for form, distance, name, bounds, pairs in zip(part["form"], part["distance"], part["name"], least, apart[1]):
            if name is None or pd.isna(name):
                near = np.argpartition(pairs, FIRST)[:FIRST] if len(forms) > FIRST else np.arange(len(forms))
                best = min(zip(distances(form, codes[near], lengths[near]).tolist(), (names[i] for i in near)))
                found.append((form, *best))
                continue
            best = before = (int(distance), name)
            near = np.flatnonzero(bounds <= distance)
            near = near[np.argsort(bounds[near], kind="stable")]
            for at in range(0, len(near), AT_ONCE):
                some = near[at:at + AT_ONCE]
                some = some[[(bounds[i], names[i]) < best for i in some]]
                if len(some):
                    best = min(best, *zip(distances(form, codes[some], lengths[some]).tolist(), (names[i] for i in some)))
            if best < before:
                found.append((form, *best))
    return pd.DataFrame(found, columns=["form", "distance", "name"])
