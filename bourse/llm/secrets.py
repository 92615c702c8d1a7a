"""Secret scan: fixed patterns, and credential formats inferred from labelled examples."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.automata import Automaton

ASSIGN = re.compile(
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE = ["assign", "access", "hex"]
_WORDS = ("passw", "secret", "token", "api")
# What a credential of an inferred format may consist of.
LEAST = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST},}}")
# Where a credential may begin within such a run: after a separator or an escaped character of a URL.
_PART = re.compile(r"(?<=[+/_.=-])(?=[A-Za-z0-9])|(?<=%[0-9A-Fa-f]{2})")
EXAMPLES = 120

_HEX_DIGITS = "0123456789abcdef"
_WORD = string.ascii_letters + string.digits
# Published formats: fixed text, and (alphabet, length) for random parts.
FORMATS = {
    "github": ["ghp_", (_WORD, 36)],
    "gitlab": ["glpat-", (_WORD + "_-", 20)],
    "slack": ["xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (_WORD, 24)],
    "google": ["AIza", (_WORD + "_-", 35)],
    "stripe": ["sk_live_", (_WORD, 24)],
    "npm": ["npm_", (_WORD, 36)],
    "sendgrid": ["SG.", (_WORD + "_-", 22), ".", (_WORD + "_-", 43)],
    "jwt": ["eyJ", (_WORD, 33), ".eyJ", (_WORD + "_-", 60), ".", (_WORD + "_-", 43)],
}


def labelled_credentials(n: int = EXAMPLES, seed: int = 5) -> dict[str, list[str]]:
    """Random examples of every format; none is a real credential."""
    draw = random.Random(seed)
    part = lambda p: p if isinstance(p, str) else "".join(draw.choices(p[0], k=p[1]))
    return {label: ["".join(map(part, parts)) for _ in range(n)] for label, parts in FORMATS.items()}


def learn_formats(labelled: dict[str, list[str]]) -> dict[str, Automaton]:
    """One automaton for each label."""
    return {label: Automaton(examples) for label, examples in labelled.items()}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed patterns, in order; offsets count code points."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _part_spans(text: str, start: int, stop: int, formats: list[Automaton]) -> Iterator[tuple[int, int, int]]:
    """(start, format, end) of the parts of a run that a format explains, from left to right."""
    free = start
    for at in [start, *(m.start() for m in _PART.finditer(text, start + 1, stop))]:
        if at < free or stop - at < LEAST:
            continue
        ends = [
            (max((e for e in f.beginnings(text, at, stop, f.least - 0.2) if e == stop or not text[e].isalnum()), default=0), -i)
            for i, f in enumerate(formats)
            if text.startswith(f.head, at)
        ]
        end, i = max(ends, default=(0, 0))
        if end - at >= LEAST:
            free = end
            yield at, -i, end


def format_spans(text: str, formats: list[Automaton], taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of candidates that a format explains as well as its own examples, outside ``taken``.

    A candidate is a whole run of characters or, as in URLs and ``NAME=value`` lines, a part of one.
    """
    for m in CANDIDATE.finditer(text):
        value = m[0].rstrip(".=-/")
        start, end = m.start(), m.start() + len(value)
        best, i = max((f.score(value, f.least - 0.2), -i) for i, f in enumerate(formats))
        whole = [(start, -i, end)] if best > float("-inf") else []
        if whole and value.startswith(formats[-i].head):
            found = whole
        else:
            found = list(_part_spans(text, start, end, formats)) or whole
        for a, i, b in found:
            # Words of one case, though long, are no credentials.
            if not (text[a + 1 : b].islower() or text[a:b].isupper() or any(x < b and a < y for x, _, y in taken)):
                yield a, len(BASE) + i, b


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", formats: dict[str, Automaton] | None = None
) -> DataFrame:
    """Find secrets in every text.

    Returns one row per input row: the id, the number of ``n_assign``, ``n_access``
    and ``n_hex`` spans, ``base_sha256`` of these spans, ``spans`` (all of them and
    those of inferred formats) and ``n_formats``.  A span reads ``kind:start:end``;
    spans are ordered by start, then kind.  A missing text is taken as empty.
    Repeated rows give equal results, and other columns are ignored.
    """
    formats = formats or learn_formats(labelled_credentials())
    kinds, automata = [*BASE, *formats], list(formats.values())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = lambda spans: ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                more = list(format_spans(text, automata, base))
                counts = [sum(k == i for _, k, _ in base) for i in range(len(BASE))]
                digest = hashlib.sha256(write(base).encode()).hexdigest()
                rows.append((*counts, digest, write(sorted(base + more)), len(more)))
            columns = zip(*rows) if rows else [[]] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=names)

    names = ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_formats"]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        task,
        f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_formats long",
    ).withColumnRenamed("id", id_col)
