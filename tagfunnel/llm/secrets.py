"""Finding secrets in source code, configuration and prose.

A small lexer reads every line that assigns something and yields pairs of a
target name and the literals given to it: ``name = "literal"``, ``name:
literal``, ``"name" => 'literal'``, ``names["name"] = b"literal"``, strings in
triple quotes, on later lines or joined from parts, ``#define`` lines, XML
elements, and constants that were given a literal elsewhere in the text, also by
way of other names. Each pair is scored by how sensitive the name sounds and how
much the literal, its parts put together, looks like a credential. Fixed formats (credential assignments, access key ids, long hex
strings) are found as well.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfunnel.llm.tables import read_table

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
FORMATS = ("assign", "access", "hex")
KINDS = (*FORMATS, "literal")

# How strongly a word in a target name says that its value is a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "passcode": 0.9, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "auth": 0.7,
             "authorization": 0.9, "privatekey": 1.0, "accesskey": 1.0, "secretkey": 1.0, "encryptionkey": 1.0,
             "signingkey": 1.0, "connectionstring": 0.8, "webhook": 0.6}
# Whole values that stand for a secret given elsewhere: $NAME, ${...}, $(...), %NAME%, %(name)s, <...>, {{...}}, "your key".
PLACEHOLDER = re.compile(
    r"(?i)x+|\*+|\.+|true|false|null|none|nil|undefined|changeme|password|secret|token|string|test|todo|"
    r"(?:your|example)(?:[-_. ]?(?:api|access|auth|client|private|secret|key|token|password|passwd|passphrase|user|name|"
    r"value|string|id|here|com|org))*|"
    r"\$(?-i:[A-Z_][A-Z0-9_]*|[a-z_][A-Za-z_]*[0-9]*)(?:(?:[.:]|->)[a-z_]\w*)*|%\w+%|%\(\w+\)[a-z]|<[^<>]*>|\$\([^()]*\)|"
    r"(?:\$?(?:\{\{[^{}]*\}\}|\{[^{}]*\})[-_.:/@ ]*)+")
STRONG = 0.9
THRESHOLD = 0.6

# Escapes are read alike in and outside strings, so an unclosed quote is tried once and not at every escaped one after it.
_LEXEMES = re.compile(r"""(?P<string>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`(?:[^`\\\n]|\\.)*`)"""
                      r"""|(?P<compare>[=!<>]=+)|(?P<assign>:=|=>|=|:)|(?P<join>\+)"""
                      r"""|(?P<word>(?:[^\s"'`=:+,;(){}\[\]<>\\]|\\.)+)|(?P<end>[,;(){}\[\]<>"'`])""")
_LINE = re.compile(r"[^\n]+")
_PREFIXES = {"b", "r", "f", "u", "l", "br", "rb", "fr", "rf", "u8"}
_STRING = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
_TRIPLE = re.compile(r'''"""((?:[^"\\]|\\.|"(?!""))*+)"""|\'\'\'((?:[^'\\]|\\.|'(?!''))*+)\'\'\'''', re.DOTALL)
# What may follow an assignment, an opening bracket or a plus sign at the end of its line.
_LATER_STRINGS = re.compile(rf"[ \t]*+[\\]?[ \t]*+(?:(?:#|//)[^\n]*+)?\n\s*+((?:[bru]?{_STRING}\s*+(?:[+.\\]\s*+)?)++)")
_LATER_VALUE = re.compile(r"[ \t]*+(?:[|>][-+0-9]*+)?[ \t]*+\n[ \t]++([^\s#\"'][^\n]*+)")
_EACH_STRING = re.compile(_STRING)
_DEFINE = re.compile(rf"#[ \t]*+define[ \t]++(\w++)[ \t]++(?:({_STRING})|([^\s\"']++))")
_ELEMENT = re.compile(r"<([A-Za-z][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>\s]++)\s*+</\1\s*+>")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Secret(NamedTuple):
    """A finding: code points ``start`` to ``end`` of the text, of which those from ``value`` on are the secret."""

    kind: str
    start: int
    end: int
    value: int


class Literal(NamedTuple):
    text: str
    start: int
    end: int
    quoted: bool


def _string(text: str, start: int, end: int) -> Literal:
    """The string between two quotes at ``start`` and before ``end``."""
    return Literal(text[start + 1:end - 1], start + 1, end - 1, True)


def _target(lexemes: list[tuple], i: int) -> str | None:
    """The name that the assignment sign at ``i`` gives a value: a key in brackets, or the name before its type."""
    if i > 3 and lexemes[i - 1][1] == "]" and lexemes[i - 3][1] == "[" and lexemes[i - 2][0] in ("string", "word"):
        i -= 1
    elif i > 2 and lexemes[i][1] == "=" and lexemes[i - 2][1] == ":" and lexemes[i - 3][0] == lexemes[i - 1][0] == "word":
        i -= 2
    return lexemes[i - 1][1].strip("\"'`") if i and lexemes[i - 1][0] in ("string", "word") else None


def _value(text: str, lexemes: list[tuple], i: int) -> list[Literal]:
    """The literals that follow the assignment sign at ``i``, on its line or on later ones."""
    values, j = [], i + 1
    bracket = j < len(lexemes) and lexemes[j][1] in ("(", "[")
    j += bracket
    while j < len(lexemes) and lexemes[j][0] in ("string", "word"):
        what, value, start, end = lexemes[j]
        following = lexemes[j + 1] if j + 1 < len(lexemes) else None
        if what == "word":
            if following and following[0] == "string" and following[2] == end and value.lower() in _PREFIXES:
                j += 1
                continue
            if bracket or values and not lexemes[j - 1][0] == "join":
                break
            values.append(Literal(value, start, end, False))
        elif value in ('""', "''") and (long := _TRIPLE.match(text, start)):
            group = 1 if long[1] is not None else 2
            return [*values, Literal(long[group], *long.span(group), True)]
        else:
            values.append(_string(text, start, end))
        j += 1
        if following and following[0] == "join":
            j += 1
        elif what == "word":
            return values
    if j < len(lexemes) and not lexemes[j][1].startswith(("#", "//")):
        return values
    later = _LATER_STRINGS.match(text, lexemes[j - 1][3]) if bracket or not values or lexemes[j - 1][0] == "join" else None
    if later:
        return values + [_string(text, *m.span()) for m in _EACH_STRING.finditer(text, *later.span(1))]
    return values


def assignments(text: str) -> list[tuple[str, list[Literal]]]:
    """(target name, literals of its value) for each assignment in source or configuration syntax, in text order."""
    found = []
    for line in _LINE.finditer(text):
        if "=" not in line[0] and ":" not in line[0]:
            continue
        lexemes = [(m.lastgroup, m[0], m.start(), m.end()) for m in _LEXEMES.finditer(text, line.start(), line.end())]
        for i, (kind, sign, start, end) in enumerate(lexemes):
            if kind != "assign" or (name := _target(lexemes, i)) is None:
                continue
            values = _value(text, lexemes, i)
            if sign == ":" and (not values or values[0].text.startswith("|")) and (block := _LATER_VALUE.match(text, end)):
                values = [Literal(block[1].rstrip(), block.start(1), block.start(1) + len(block[1].rstrip()), False)]
            if values:
                found.append((start, name, values))
    if "define" in text:
        found += [(m.start(), m[1], [_string(text, *m.span(2)) if m[2] else Literal(m[3], *m.span(3), False)])
                  for m in _DEFINE.finditer(text)]
    if "</" in text:
        found += [(m.start(), m[1], [Literal(m[2], *m.span(2), False)]) for m in _ELEMENT.finditer(text)]
    return [pair[1:] for pair in sorted(found, key=lambda pair: pair[0])]


def name_score(name: str) -> float:
    """How sensitive a target name sounds, from 0 to 1."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in parts + [a + b for a, b in zip(parts, parts[1:])]), default=0.0)


def literal_score(literal: Literal, blanks: bool = False) -> float:
    """How much a literal looks like a credential, from 0 to 1: long, mixed and no placeholder.

    With ``blanks``, a quoted literal may be a phrase of several words.
    """
    text = literal.text
    if len(text) < 6 or PLACEHOLDER.fullmatch(text) \
            or not (blanks and literal.quoted) and any(c.isspace() for c in text):
        return 0.0
    counts = Counter(text)
    bits = -sum(n * math.log2(n / len(text)) for n in counts.values())
    mixed = any(c.isdigit() for c in text) and any(c.isalpha() for c in text)
    return min(1.0, bits / 24) * (1.0 if mixed else 0.8 if literal.quoted else 0.3)


def _given_anywhere(pairs: list[tuple[str, list[Literal]]]) -> dict[str, list[Literal]]:
    """The first constant that each name is given anywhere, directly or by way of other names."""
    given, followers = {}, defaultdict(list)
    for name, values in pairs:
        if all(v.quoted for v in values):
            given.setdefault(name, values)
        elif len(values) == 1:
            followers[values[0].text].append(name)
    reached = list(given)
    for source in reached:
        for name in followers[source]:
            if name not in given:
                given[name] = given[source]
                reached.append(name)
    return given


def _resolved(pairs: list[tuple[str, list[Literal]]]) -> list[tuple[str, list[list[Literal]]]]:
    """The pairs with the literals that each value stands for: a name stands for the constant it holds at that point.

    A name that was given nothing before stands for what it is given first later on.
    """
    later = _given_anywhere(pairs)
    for _ in range(2):  # The second pass knows what each first definition holds where it stands.
        held, first, resolved = {}, {}, []
        for name, values in pairs:
            constants = [None if v.quoted else held.get(v.text) or later.get(v.text) for v in values]
            resolved.append((name, [known or [v] for v, known in zip(values, constants)]))
            if given := values if all(v.quoted for v in values) else constants[0] if len(values) == 1 else None:
                held[name] = given
                first.setdefault(name, given)
        later = first
    return resolved


def find_secrets(text: str | None) -> list[Secret]:
    """All secrets of a text by start, then by kind; none in a null or empty text.

    Matches of the fixed formats always stay. A literal with a sensitive name
    is added unless it lies inside one of those.
    """
    if not text:
        return []
    found = [Secret("assign", *m.span(), m.start(2)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [Secret("access", *m.span(), m.start()) for m in ACCESS_KEY.finditer(text)]
    found += [Secret("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    literals = set()
    for name, values in _resolved(assignments(text)):
        if weight := name_score(name):
            parts = [v for v in itertools.chain(*values) if v.text]
            if len(parts) > 1 and all(v.quoted for v in parts):
                whole = Literal("".join(v.text for v in parts), parts[0].start, parts[-1].end, True)
                if weight * literal_score(whole, weight >= STRONG) >= THRESHOLD:
                    literals.update(parts)
            literals |= {v for v in parts if weight * literal_score(v, weight >= STRONG) >= THRESHOLD}
    starts = sorted((s.start, s.end) for s in found)
    reach = list(itertools.accumulate((end for _, end in starts), max, initial=-1))
    found += [Secret("literal", v.start, v.end, v.start) for v in literals
              if reach[bisect.bisect(starts, (v.start, math.inf))] < v.end]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str | None, marker: str = "[secret]") -> str | None:
    """The text with the value of each secret replaced by a marker."""
    secrets = find_secrets(text)
    if not secrets:
        return text
    parts, at = [], 0
    for s in sorted(secrets, key=lambda s: s.value):
        if s.value >= at:
            parts += [text[at:s.value], marker]
        at = max(at, s.end)
    return "".join([*parts, text[at:]])


FINDINGS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType())] + [
    T.StructField(name, T.IntegerType()) for name in ("start", "end", "value")]))


@F.pandas_udf(FINDINGS)
def _secrets(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [s._asdict() for s in find_secrets(text)])


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact)


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (kind, start, end, value), empty where none is found.

    A column ``secrets`` that is already there is replaced.
    """
    return docs.withColumn("secrets", _secrets(F.col("text")))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a marker; other texts and columns stay as they are."""
    return docs.withColumn("text", _redacted(F.col("text")))


def _of(secrets: Column, *kinds: str) -> Column:
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def _joined(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every row of ``documents``."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    secrets = F.col("secrets")
    return found.select(
        "doc_id",
        *[F.size(_of(secrets, kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(F.encode(_joined(_of(secrets, *FORMATS)), "UTF-8"), 256).alias("base_sha256"),
        _joined(secrets).alias("spans"))
