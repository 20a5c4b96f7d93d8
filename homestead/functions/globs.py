"""Hadoop-style path globs as Spark column predicates.

``*`` and ``?`` stay within one path segment, ``**`` crosses segments,
``[...]`` is a character class and ``{a,b}`` an alternation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob into an anchored Java regular expression."""
    out: list[str] = []
    i, n = 0, len(pattern)
    depth = 0
    while i < n:
        c = pattern[i]
        if c == "*":
            if i + 1 < n and pattern[i + 1] == "*":
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        elif c == "\\" and i + 1 < n:
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def escape_glob(path: str) -> str:
    """A glob that matches just this path."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_match(path: Column | str, pattern: str) -> Column:
    """True where the whole path matches the glob."""
    col = F.col(path) if isinstance(path, str) else path
    return col.rlike(glob_to_regex(pattern))


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"([^/]*)$", 1)
