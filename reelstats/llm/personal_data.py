"""Finding and masking personal data, also where it is disguised.

Plain e-mail addresses, IP addresses, payment card numbers and phone numbers
are matched in the text itself. A transducer then rewrites disguises (look-alike
letters, full-width and other scripts' digits, spelled digits, "at" and "dot"
in words or brackets) and remembers which source characters each rewritten
part stands for; what is detected in the rewritten text is mapped back to them.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text_batches import map_rows, map_texts, texts_of

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, in pairs.
LOOK_ALIKES = dict(
    zip(
        "аАВсСеЕНіІјЈКМоОрРѕЅТуУхХԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινρ",
        "aABcCeEHiIjJKMoOpPsSTyYxXdqwABEZHIKMNOPTYXoivp",
    )
)
PLAIN_SIGNS = {" ": " ", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": "."}
UNSEEN = "­​‌‍⁠﻿"
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Scripts' digits other than ASCII ones, as far as a regular expression's \d knows them.
DISGUISE = re.compile(
    rf"""(?P<at>\s?[\[({{<]\s?(?:at|@)\s?[\])}}>]\s?|(?<=[A-Za-z0-9])\sat\s(?=[A-Za-z0-9-]+(?:\sdot\s|\s?[\[({{<]\s?dot)))
    |(?P<dot>\s?[\[({{<]\s?(?:dot|\.)\s?[\])}}>]\s?|(?<=[A-Za-z0-9])\sdot\s(?=[A-Za-z0-9]))
    |(?P<digits>\bplus[\s,-]+(?=[0-9])|\b(?:plus[\s,-]+)?{_DIGIT}(?:[\s,-]+{_DIGIT})*\b(?!@))
    |(?P<unseen>[{UNSEEN}]+)
    |(?P<sign>[{"".join(LOOK_ALIKES)}{"".join(PLAIN_SIGNS)}！-～]|(?![0-9])\d)""",
    re.VERBOSE | re.IGNORECASE,
)
# In lower case, what disguises other than look-alike characters contain; most texts can skip the transducer.
BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]")
SPELLED = re.compile(rf"(?:plus|[0-9])[\s().,-]*{_DIGIT}|(?:plus|{_DIGIT})[\s().,-]+(?:{_DIGIT}|[0-9])")
# As many digits, spelled or not, as the shortest phone number has, or two with a dot between them as in an IP address.
NUMBER = re.compile(rf"(?:(?:{_DIGIT}|[0-9])[\s().,-]*+){{9}}|{_DIGIT}\.(?:{_DIGIT}|[0-9])|[0-9]\.{_DIGIT}")
DOT_WORD = re.compile(r"\sdot\s")
# What announces a phone number shortly before it.
PHONE_CUE = re.compile(r"\b(?:call|dial|phone|telephone|tel|ring|mobile|cell|number|reach|fax|text)\b", re.IGNORECASE)
CUE_REACH = 40
NOT_LATIN = re.compile(f"[^\x00-\x9f\xa1-\xac\xae-ɏ—-‣‥- ]")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of undisguised personal data, by start, then kind as listed in ``KINDS``."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end, "email"))
        else:
            end = max(end, 0)
        at = text.find("@", max(at + 1, end))
    if "." in text:
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), m.end(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def counts_along(digits: str) -> bool:
    """Whether at least half of the steps between ``digits`` go up or down by one, as in counting aloud."""
    return 2 * sum(abs(int(a) - int(b)) == 1 for a, b in zip(digits, digits[1:])) >= len(digits) - 1


def plain_form(text: str) -> tuple[str, list[int], list[int], list[tuple[int, int]]]:
    """``text`` without disguises, with what maps it back.

    Returns the rewritten text; where each of its parts starts in it and in
    the source (a rewritten part is one step, other parts run side by side);
    and the rewritten parts' places as (start, end).
    """
    parts: list[str] = []
    here, there, changed = [0], [0], []
    size = last = 0

    def add(part: str, source: int) -> None:
        nonlocal size
        parts.append(part)
        here.append(size)
        there.append(source)
        size += len(part)

    for m in DISGUISE.finditer(text):
        if m.lastgroup == "at":
            new = "@"
        elif m.lastgroup == "dot":
            new = "."
        elif m.lastgroup == "digits":
            words = re.findall("[a-z]+", m[0].lower())
            new = "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in words)
        elif m.lastgroup == "unseen":
            new = ""
        else:
            new = LOOK_ALIKES.get(m[0]) or PLAIN_SIGNS.get(m[0]) or unicodedata.normalize("NFKC", m[0])
            if new.isdecimal():
                new = str(unicodedata.digit(new))
        add(text[last : m.start()], last)
        changed.append((size, size + len(new)))
        add(new, m.start())
        last = m.end()
    add(text[last:], last)
    here.append(size)
    there.append(len(text))
    return "".join(parts), here, there, changed


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Source spans of personal data that shows only once disguises are undone."""
    if text.isascii() or not NOT_LATIN.search(text):
        lower = text.lower()
        if not any(pattern.search(lower) for pattern in (BRACKETED, DOT_WORD)) and not (SPELLED.search(lower) and NUMBER.search(lower)):
            return []
    plain, here, there, changed = plain_form(text)
    if not changed:
        return []
    starts = [start for start, _ in changed]

    def source(at: int, is_end: bool) -> int:
        """The source position of a boundary in the rewritten text; ends take in the whole of a rewritten part."""
        if is_end:
            k = bisect_right(here, at - 1) - 1
            inside = (there[k + 1] - there[k]) != (here[k + 1] - here[k])
            return there[k + 1] if inside else there[k] + at - here[k]
        k = bisect_right(here, at) - 1
        inside = (there[k + 1] - there[k]) != (here[k + 1] - here[k])
        return there[k] if inside else there[k] + at - here[k]

    found = plain_spans(plain)
    for start, end in changed:  # spelled digits are a phone number without a plus sign, too, unless somebody just counts
        if 9 <= end - start <= 15 and (digits := plain[start:end]).isdecimal():
            if not counts_along(digits) or PHONE_CUE.search(plain, max(0, start - CUE_REACH), start):
                found.append((start, end, "phone"))
    out = set()
    for start, end, kind in found:
        k = bisect_right(starts, end - 1) - 1
        if k >= 0 and changed[k][1] >= start and changed[k][0] < end:
            span = (source(start, False), source(end, True), kind)
            if not any(s <= span[0] and span[1] <= e for s, e, _ in known):
                out.add(span)
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs``.

    Counts and ``base_sha256`` (of ``kind:start:end``, comma-joined) cover the
    undisguised spans, ``spans`` lists these and the disguised ones, in code
    points with ends exclusive. Null texts are empty and have none; repeated
    rows are searched one by one.
    """

    def search(part: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": part.column(0), **{f"n_{k}": [] for k in KINDS}, "base_sha256": [], "spans": []}
        for text in part.column(1).to_pylist():
            base = plain_spans(text)
            kinds = [kind for _, _, kind in base]
            for kind in KINDS:
                out[f"n_{kind}"].append(kinds.count(kind))
            out["base_sha256"].append(hashlib.sha256(written(base).encode()).hexdigest())
            more = disguised_spans(text, base)
            out["spans"].append(written(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))))
        return out

    return map_texts(texts_of(docs), search, SCHEMA)


def mask(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind in angle brackets.

    What is left can itself read as personal data once its neighbour is gone
    (the rest of a run of digits), so masking goes on until nothing is found.
    """
    while (masked := _masked_once(text)) != text:
        text = masked
    return text


def _masked_once(text: str) -> str:
    base = plain_spans(text)
    parts, last = [], 0
    for start, end, kind in sorted(base + disguised_spans(text, base)):
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]]) if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars``, where present, follows. Null texts stay null."""
    names = docs.columns

    def rewrite(part: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        at = names.index("text")
        masked = [mask(t) if known else None for t, known in zip(texts.to_pylist(), part.column(at).is_valid().to_pylist())]
        columns = list(part.columns)
        columns[at] = pa.array(masked, part.schema.field(at).type)
        return pa.RecordBatch.from_arrays(columns, schema=part.schema)

    masked = map_rows(docs, rewrite)
    if "n_chars" in names:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked
