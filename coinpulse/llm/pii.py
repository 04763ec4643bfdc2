r"""Personal data, also where it is disguised.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Then
transducers undo disguises: look-alike letters and foreign digits, ``name [at] host dot
org``, and digits spelled as words.  They keep the source range of every character they
write, so what the same patterns find in the plain text maps back to the original one.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.llm.storage import corpus_table

KINDS = ("email", "ip", "card", "phone")
#: Disguised finds may also be a name, a bare "at" and a host, as in "look at example.com".
HIDDEN_KINDS = tuple(f"hidden_{kind}" for kind in (*KINDS, "maybe_email"))
FOUND = "kinds array<string>, starts array<int>, ends array<int>"

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХасеорхуіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaceopxyijsdhABEZHIKMNOPTYXo", strict=True))
DIGIT_WORDS = dict(zip("zero oh one two three four five six seven eight nine".split(), "00123456789", strict=True))
PLAIN = LOOK_ALIKES | {c: str(unicodedata.digit(c)) for c in map(chr, range(0x660, 0x1FBFA)) if c.isdecimal()} | {
    chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
#: From Greek on; every character in PLAIN is among these.
UNUSUAL = re.compile("[\u0370-\U0010ffff]")
TO_PLAIN = str.maketrans(PLAIN)

WORD = r"[A-Za-z0-9_%+-]+"
AT = r"(?:\s*[\[({<]\s*at\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
DOT = r"(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+|\.)"
#: An @ or a word for it, and a host after it.  After a bare "at" the host ends in a name
#: of letters, unlike "at 3.5", and holds no end of a sentence, unlike "at noon.Then".
AT_HOST = re.compile(
    rf"(?:[\[({{<]\s*[Aa][Tt]\s*[\])}}>]|@)\s*(?i:{WORD}(?:{DOT}{WORD})+)"
    rf"|\s[Aa][Tt]\s+(?!\S*[a-z]\.[A-Z])(?i:{WORD}(?:{DOT}{WORD})*{DOT}[a-z]{{2,}}(?![A-Za-z0-9_%+-]))")
#: The part before it, read backwards.
LOCAL_BACKWARDS = re.compile(rf"(?i){WORD}(?:(?:\s*[\])}}>]\s*tod\s*[\[({{<]\s*|\s+tod\s+|\.){WORD})*")
MAY_BE_PROSE = re.compile(r"(?i)[^\s@]+\s+at\s+[^\s@]+")
AT_OR_DOT = re.compile(rf"(?i)(?P<at>{AT})|{DOT}")
SPELLED = re.compile(rf"(?i)\b(?=[efnostz])(?:(?:{'|'.join(DIGIT_WORDS)})\b[\s,-]*){{7,}}")
DIGIT_WORD = re.compile(rf"(?i)({'|'.join(DIGIT_WORDS)})[\s,-]*")


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    return (sum(doubled[::2]) + sum(d * 2 - 9 * (d > 4) for d in doubled[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything the four patterns find, in order."""
    found, free = [], 0
    if "@" in text:
        # The part before the @ is found backwards, so long texts without one cost nothing.
        for m in HOST.finditer(text):
            start = m.start()
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                free = m.end()
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """(start, end, plain form) of the disguised places of a text, in order, not overlapping."""
    found = []
    free = 0
    for host in AT_HOST.finditer(text):
        end = host.start()
        while end > free and text[end - 1].isspace():
            end -= 1
        if end > free and text[end - 1] in LOCAL and text[end - 1] != ".":
            start = end - LOCAL_BACKWARDS.match(text[free:end][::-1]).end()
            found += [(m.start(), m.end(), "@" if m["at"] else ".") for m in AT_OR_DOT.finditer(text, start, host.end()) if m[0] not in ("@", ".")]
            free = host.end()
    for run in SPELLED.finditer(text):
        words = list(DIGIT_WORD.finditer(text, *run.span()))
        # A long run of digits is a phone number in disguise; it starts with the plus such a number has.
        for i, m in enumerate(words):
            end = m.end(1) if i == len(words) - 1 else m.end()
            found.append((m.start(), end, "+" * (i == 0 and text[max(m.start() - 1, 0)] != "+") + DIGIT_WORDS[m[1].lower()]))
    kept, free = [], 0
    for start, end, plain in sorted(found):
        if start >= free:
            kept.append((start, end, plain))
            free = end
    return kept


def hidden_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number in HIDDEN_KINDS, end) in ``text`` of what the patterns find only once disguises are undone."""
    unusual = UNUSUAL.search(text) is not None
    plain = text.translate(TO_PLAIN) if unusual else text
    changes = rewrites(plain)
    if not changes and not unusual:
        return []
    # Pieces of the plain text with their place in it and in the source.
    pieces, at, source, length = [], [0], [0], 0
    for start, end, new in [*changes, (len(plain), len(plain), "")]:
        for piece, begin in ((plain[source[-1] : start], source[-1]), (new, start)):
            pieces.append(piece)
            length += len(piece)
            at.append(length)
            source.append(start if begin != start or piece is not new else end)
    back = lambda i: _source_of(i, at, source)
    base = base_spans(text)
    begins, reached = [s for s, _, _ in base], [0, *accumulate((e for _, _, e in base), max)]
    found = [(back(s)[0], kind, back(e - 1)[1]) for s, kind, e in base_spans("".join(pieces))]
    return [(s, len(KINDS) if kind == 0 and MAY_BE_PROSE.fullmatch(plain, s, e) else kind, e)
            for s, kind, e in found if e > reached[bisect_right(begins, s)]]


def _source_of(i: int, at: list[int], source: list[int]) -> tuple[int, int]:
    """Source range of character ``i``: one character of a copied piece, or all that a rewritten one stands for."""
    piece = bisect_right(at, i) - 1
    if piece % 2:
        return source[piece], source[piece + 1]
    return source[piece] + i - at[piece], source[piece] + i - at[piece] + 1


def _find(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or ""
        spans = sorted([(s, k, e, KINDS) for s, k, e in base_spans(text)] + [(s, k, e, HIDDEN_KINDS) for s, k, e in hidden_spans(text)])
        rows.append(([names[k] for _, k, _, names in spans], [s for s, *_ in spans], [e for _, _, e, _ in spans]))
    return pd.DataFrame(rows, columns=["kinds", "starts", "ends"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: doc_id, kinds, starts and ends, in order of start.

    Disguised finds have kinds that begin with ``hidden_`` and are never part of a plain find, though they may extend one.
    ``hidden_maybe_email`` is a word, a bare "at" and a host name, which may well be prose.
    NULL texts have none; repeated rows are kept.  Offsets are code points, end exclusive.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(_find, FOUND)(text_col).alias("found"))
            .select("doc_id", "found.*"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    spans = F.arrays_zip("kinds", "starts", "ends")
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kinds"], x["starts"], x["ends"])), ",")
    count = lambda kind: F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", *(count(kind) for kind in KINDS),
        F.sha2(joined(F.filter(spans, lambda s: ~s["kinds"].startswith("hidden_"))), 256).alias("base_sha256"),
        joined(spans).alias("spans"))
