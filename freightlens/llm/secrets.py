"""Credentials in texts, with weak parts reported only beside the parts that complete them.

A credential usually comes in parts: an access identifier, a secret and an
endpoint.  Some parts are certain on their own (a long assigned password, an
``AKIA`` key, a long hexadecimal string).  Others are weak: a short password, a
client id, a bare random-looking string or an address mean little alone, but
near a complementary part they complete a usable credential.  The parts of a
text are intervals; an interval join within each scope (a block of text between
empty lines) links the ones that lie near each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.texts import map_texts, text_table
from freightlens.sources.tables import read_table

# Kinds that are certain on their own, in the order that breaks ties of their starts.
CERTAIN_KINDS = ("assign", "access", "hex")
# Weak kinds, reported only when linked.
WEAK_KINDS = ("identifier", "short_secret", "random", "endpoint")
# Two parts are linked when at most so many characters lie between them in one scope.
REACH = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Taking only long runs gives the same matches as taking all runs and dropping short ones.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(
    r"""\b(?:access_?key_?id|access_?id|client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
    re.I | re.A,
)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{24,}(?![A-Za-z0-9+/])")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,9}://[^\s"'<>]+""")
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")
_ASSIGN_LENGTH = 12
_SHORT_LENGTH = 6

# What each weak kind needs nearby; every set must be met.
_ACCESS_PARTS, _SECRET_PARTS = {"access", "identifier"}, {"assign", "hex", "short_secret", "random"}
_NEEDS = {
    "identifier": [_SECRET_PARTS],
    "short_secret": [_ACCESS_PARTS | {"endpoint"}],
    "random": [_ACCESS_PARTS],
    "endpoint": [_ACCESS_PARTS, _SECRET_PARTS],
}

Span = tuple[str, int, int]


def _parts(text: str) -> tuple[list[Span], list[Span]]:
    """Certain and weak parts of a text as (kind, start, end), end exclusive."""
    certain, weak = [], []
    lowered = text.lower()
    if any(w in lowered for w in _WORDS):
        for m in _ASSIGN.finditer(text):
            size = m.end(2) - m.start(2)
            if size >= _ASSIGN_LENGTH:
                certain.append(("assign", *m.span()))
            elif size >= _SHORT_LENGTH:
                weak.append(("short_secret", *m.span()))
    certain += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    certain += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(w in lowered for w in ("id", "user", "login")) and ("=" in text or ":" in text):
        weak += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    if "://" in text:
        weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    if weak or certain:
        taken = sorted((s, e) for _, s, e in certain)
        starts = [s for s, _ in taken]
        for m in _RANDOM.finditer(text):
            word = m.group()
            near = bisect_left(starts, m.end())
            inside = any(e > m.start() for _, e in taken[max(0, near - 3) : near])
            if not inside and re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word):
                weak.append(("random", *m.span()))
    return certain, weak


def _linked(text: str, certain: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts that have every complementary part within reach, in the same scope."""
    ends = [m.start() for m in _SCOPE_END.finditer(text)]
    places: dict[tuple[int, str], list[Span]] = {}
    for part in sorted([*certain, *weak], key=lambda p: p[1]):
        places.setdefault((bisect_left(ends, part[1]), part[0]), []).append(part)
    starts = {key: [p[1] for p in parts] for key, parts in places.items()}

    def near(part: Span, kinds: set[str]) -> bool:
        scope = bisect_left(ends, part[1])
        for kind in kinds:
            if parts := places.get((scope, kind)):
                # Parts of one kind don't overlap, so only the neighbours on both sides can be the nearest.
                at = bisect_left(starts[scope, kind], part[1])
                if any(p[1] <= part[2] + REACH and p[2] + REACH >= part[1] for p in parts[max(0, at - 1) : at + 1]):
                    return True
        return False

    return [p for p in weak if all(near(p, kinds) for kinds in _NEEDS[p[0]])]


def find_spans(text: str | None) -> list[Span]:
    """Certain parts and linked weak parts of a text, by start, then kind."""
    if not text:
        return []
    certain, weak = _parts(text)
    found = certain + (_linked(text, certain, weak) if weak else [])
    order = {k: i for i, k in enumerate(CERTAIN_KINDS + WEAK_KINDS)}
    return sorted(found, key=lambda p: (p[1], order[p[0]], p[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: an array of (kind, start, end) in code points, end exclusive.

    Every input row gives one row.  A NULL or empty text has no spans; repeated
    rows and ties of ``doc_id`` are handled row by row; other columns are ignored.
    """
    span = T.StructType.fromDDL("kind string, `start` int, `end` int")

    def start() -> Callable[[str | None], tuple]:
        return lambda text: ([{"kind": k, "start": s, "end": e} for k, s, e in find_spans(text)],)

    return map_texts(text_table(docs, id_col, text_col), [T.StructField("spans", T.ArrayType(span))], start)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per certain kind, a digest of the certain spans, and all spans as text."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, CERTAIN_KINDS),
        F.sha2(_joined(certain), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
