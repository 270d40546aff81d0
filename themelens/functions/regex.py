"""RE2 patterns on the JVM regex engine.

Lexicon patterns are written in RE2 syntax. Spark's ``rlike`` runs
``java.util.regex``, which differs in ways that change theme counts:

* ``.`` in Java also refuses ``\\r``, U+0085, U+2028 and U+2029; in RE2 it refuses
  only ``\\n``. The UNIX_LINES flag ``(?d)`` makes Java agree.
* ``\\b`` in Java 17 treats every Unicode letter as a word character, so "AI" inside
  Japanese text is not at a boundary; RE2's ``\\b`` is ASCII-only. We spell the
  ASCII boundary out with look-arounds.
* ``$`` in Java also matches before a final line break; in RE2 (without ``m``) it
  matches only at the end, like ``\\z``.
* RE2's named group ``(?P<name>...)`` is ``(?<name>...)`` in Java.

The translation is done once on the driver; the resulting pattern is a literal, so
Spark compiles it once per task and matching stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "[0-9A-Za-z_]"
ASCII_BOUNDARY = f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"
ASCII_NON_BOUNDARY = f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))"


def re2_to_java(pattern: str) -> str:
    """Rewrite an RE2 pattern so ``java.util.regex`` matches the same strings."""
    multiline = "(?m" in pattern or ("(?" in pattern and "m)" in pattern)
    out: list[str] = []
    i, n = 0, len(pattern)
    in_class = False
    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if not in_class and nxt == "b":
                out.append(ASCII_BOUNDARY)
            elif not in_class and nxt == "B":
                out.append(ASCII_NON_BOUNDARY)
            else:
                out.append(pattern[i : i + 2])
            i += 2
            continue
        if in_class:
            if c == "]":
                in_class = False
            elif c == "[" and pattern.startswith("[:", i):
                end = pattern.find(":]", i + 2)
                if end != -1:
                    out.append(_posix_class(pattern[i + 2 : end]))
                    i = end + 2
                    continue
            # Java would read '[' as a nested class and '&&' as an intersection.
            out.append("\\" + c if c in "[&" else c)
            i += 1
            continue
        if c == "[":
            in_class = True
            out.append(c)
            i += 1
            # A ']' right after '[' or '[^' is a literal member of the class.
            if pattern.startswith("^", i):
                out.append("^")
                i += 1
            if pattern.startswith("]", i):
                out.append("\\]")
                i += 1
            continue
        if c == "(" and pattern.startswith("(?P<", i):
            out.append("(?<")
            i += 4
            continue
        if c == "$" and not multiline:
            out.append("\\z")
            i += 1
            continue
        out.append(c)
        i += 1
    return "(?d)" + "".join(out)


def _posix_class(name: str) -> str:
    table = {
        "alpha": "A-Za-z",
        "digit": "0-9",
        "alnum": "0-9A-Za-z",
        "upper": "A-Z",
        "lower": "a-z",
        "space": "\\t\\n\\x0B\\f\\r ",
        "word": "0-9A-Za-z_",
        "punct": "!-/:-@\\[-`{-~",
        "xdigit": "0-9A-Fa-f",
    }
    if name not in table:
        raise ValueError(f"unsupported POSIX class [:{name}:]")
    return table[name]


def lowered(text: Column | str) -> Column:
    """Lower-cased text, the form every theme pattern is matched against."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def matches(text: Column | str, pattern: str) -> Column:
    """True when ``text`` contains a match of the RE2 ``pattern`` anywhere (NULL for NULL text)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(re2_to_java(pattern))


def matches_lowered(text: Column | str, pattern: str) -> Column:
    """True when the lower-cased ``text`` contains a match of the RE2 ``pattern``."""
    return fast_matches(lowered(text), pattern)


def _class_end(pattern: str, open_at: int) -> int:
    """Index of the ``]`` that ends the class opened at ``open_at`` (the last character if none does)."""
    i = open_at + 1
    i += pattern.startswith("^", i)
    i += pattern.startswith("]", i)  # a leading ']' is a member
    while i < len(pattern) and pattern[i] != "]":
        if pattern[i] == "\\":
            i += 1
        elif pattern.startswith("[:", i) and ":]" in pattern[i + 2:]:
            i = pattern.index(":]", i + 2) + 1
        i += 1
    return min(i, len(pattern) - 1)


_META = set("\\.^$|?*+()[]{}")


def top_level_alternatives(pattern: str) -> list[str]:
    """Split an RE2 pattern into its top-level alternatives.

    A single non-capturing group around the whole pattern is looked through, so
    ``(?:a|b(?:c|d))`` gives ``["a", "b(?:c|d)"]``. Patterns with inline flags are
    returned whole.
    """
    body = pattern
    if body.startswith("(?:") and _closing_paren(body, 0) == len(body) - 1:
        body = body[3:-1]
    if body.startswith("(?") and not body.startswith("(?:"):
        return [pattern]
    parts, depth, start, i = [], 0, 0, 0
    while i < len(body):
        c = body[i]
        if c == "\\":
            i += 2
            continue
        if c == "[":
            i = _class_end(body, i)
        elif c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
        elif c == "|" and depth == 0:
            parts.append(body[start:i])
            start = i + 1
        i += 1
    parts.append(body[start:])
    return parts


def _closing_paren(pattern: str, open_at: int) -> int:
    depth, i = 0, open_at
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            i += 2
            continue
        if c == "[":
            i = _class_end(pattern, i)
        elif c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth == 0:
                return i
        i += 1
    return -1


def required_literal(alternative: str) -> str | None:
    """A substring every match of ``alternative`` must contain: its leading literal run.

    Leading ``\\b``, ``\\B`` and ``^`` are skipped; a quantifier after the run makes its
    last character optional, so that character is dropped. Runs shorter than two
    characters are not worth a test and give ``None``.
    """
    i, n = 0, len(alternative)
    while i < n and (alternative.startswith(("\\b", "\\B"), i) or alternative[i] == "^"):
        i += 2 if alternative[i] == "\\" else 1
    run = []
    while i < n and alternative[i] not in _META:
        run.append(alternative[i])
        i += 1
    if i < n and alternative[i] in "?*+{" and run:
        run.pop()
    return "".join(run) if len(run) >= 2 else None


def fast_matches(text: Column, pattern: str) -> Column:
    """Same result as ``matches(text, pattern)``, with far fewer regex evaluations.

    Java's regex engine tries every alternative at every position and Spark decodes
    the text for each regex call. Literal alternatives become substring searches on
    the UTF-8 bytes; each other alternative runs its regex only when the text holds
    the literal run the alternative starts with.
    """
    alternatives = top_level_alternatives(pattern)
    tests = []
    for alt in alternatives:
        if alt and not (set(alt) & _META):
            tests.append(text.contains(F.lit(alt)))
            continue
        regex = text.rlike(re2_to_java(alt))
        prefix = required_literal(alt)
        tests.append(text.contains(F.lit(prefix)) & regex if prefix else regex)
    if not tests:
        return text.rlike(re2_to_java(pattern))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (raw literal where possible)."""
    if not value.endswith("\\"):
        if "'" not in value:
            return "r'" + value + "'"
        if '"' not in value:
            return 'r"' + value + '"'
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
