"""CSV reading and writing: header binding, round trips, guards and sharded export."""

from __future__ import annotations

import os

import pytest

from homestead.functions.globs import glob_to_regex


def write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_glob_translation():
    import re

    rx = re.compile(glob_to_regex("current-data/*/housing_data_*.csv"))
    assert rx.match("current-data/w000-b03/housing_data_41234.csv")
    assert not rx.match("current-data/a/b/housing_data_1.csv")
    assert re.match(glob_to_regex("img*"), "img0001.bmp") and not re.match(glob_to_regex("img*"), "other.bmp")
    assert re.match(glob_to_regex("{a,b}?.csv"), "b1.csv")
