"""Personal data in texts, found from anchors.

One Aho-Corasick pass marks the places where personal data can begin or has its
fixed sign: at-signs, plus signs, digits, URL schemes and identifier cues such
as ``token``. Local parsers then expand each anchor to its boundaries and
validate it, so text between anchors is never parsed.

Kinds: email, ip, card (Luhn), phone, then login (an address with a user name,
``scheme://user:password@host``) and account (the value after an identifier
cue, which may be an IBAN, an account number in groups, a password or another
secret). Matches of one kind never overlap; a candidate that fails its check is
dropped whole. Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
# What follows each identifier cue.
CUES = {"password": "password", "passwd": "password", "token": "secret", "secret": "secret", "api_key": "secret",
        "apikey": "secret", "iban": "iban", "account": "number", "ssn": "number"}

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@]+")
ASSIGNED = re.compile(r"(?:[ _-]?(?:number|key|no|nr|id)\b\.?)?[\"']?\s{0,3}([:=#])\s{0,3}")
QUOTED = re.compile(r"([\"'])((?:(?!\1)[^\\\n]|\\.)+)\1")
# Up to a space, the next URL parameter, a closing tag or a closing quote.
BARE = re.compile(r"[\"']?((?:(?!&\w+=|</|[\"'](?:[\s,;:.)\]}>]|$))\S)+)")
# A call, an index or an attribute, as in ``password = form.password``.
CODE = re.compile(r"[A-Za-z_.]+[(\[]|[A-Za-z_]+(?:\.[A-Za-z_]+)+$")
IBAN = re.compile(r"[\s\"']{0,3}([A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30})")
NUMBER = re.compile(r"[\"']?([A-Za-z0-9_+/.-]+(?: [0-9][0-9_+/.-]*(?![A-Za-z0-9]))*)")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


@cache
def anchors():
    """The automaton over all anchors; each yields its length and its parser group."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, (1, "digit" if mark.isdigit() else mark))
    found.add_word("://", (3, "scheme"))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (len(form), CUES[cue]))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_span(text: str, at: int) -> tuple[int, int] | None:
    """The longest IBAN at ``at`` that ends with a group and passes the mod-97 check."""
    if match := IBAN.match(text, at):
        start = match.start(1)
        for end in range(match.end(), start + 14, -1):
            if text[end - 1].isalnum() and not text[end:end + 1].isalnum():
                code = re.sub("[ -]", "", text[start:end])
                if len(code) >= 15 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                    return start, end
    return None


def identifier_span(kind: str, text: str, at: int) -> tuple[int, int] | None:
    """The value of an identifier cue that ends at ``at``.

    Quoted secrets reach to the closing quote. Without quotes any word can be a
    password, while other secrets need eight characters and more than a name.
    """
    assigned = ASSIGNED.match(text, at)
    if kind == "iban" and (span := iban_span(text, assigned.end() if assigned else at)):
        return span
    if not assigned:
        return None
    if kind in ("iban", "number"):
        if match := NUMBER.match(text, assigned.end()):
            value = match[1].rstrip("+/.-")
            digits = sum(c.isdigit() for c in value)
            if digits >= 6 or digits and len(value) >= 8:
                return match.start(1), match.start(1) + len(value)
        return None
    if match := QUOTED.match(text, assigned.end()):
        return match.span(2)
    if match := BARE.match(text, assigned.end()):
        value = match[1].rstrip(".,;:)]}>")
        named = assigned[1] == "=" and CODE.match(match[1])
        if value and not named and (kind == "password" or len(value) >= 8 and re.search("[^A-Za-z_.-]", value)):
            return match.start(1), match.start(1) + len(value)
    return None


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by kind as listed, then by start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    ends = dict.fromkeys(KINDS, 0)
    run_end = 0
    for last, (length, group) in anchors().iter(text):
        at = last - length + 1
        if group == "digit":
            # A whole run of digits has one earliest start, so the rest of a run is skipped.
            if at >= ends["card"] and (match := CARD.match(text, at)):
                ends["card"] = match.end()
                digits = re.sub("[ -]", "", match[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found["card"].append(match.span())
            if at >= run_end and at >= ends["ip"]:
                run_end = DIGITS.match(text, at).end()
                if match := IP.match(text, at):
                    ends["ip"] = match.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
                        found["ip"].append(match.span())
        elif group == "@":
            start = at
            while start > ends["email"] and LOCAL_PART.match(text, start - 1):
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                ends["email"] = match.end()
                found["email"].append((start, match.end()))
        elif group == "+":
            if at >= ends["phone"] and (match := PHONE.match(text, at)):
                ends["phone"] = match.end()
                if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                    found["phone"].append(match.span())
        elif group == "scheme":
            start = at
            while start > ends["login"] and text[start - 1].isascii() and text[start - 1].isalnum():
                start -= 1
            if start < at and (match := LOGIN.match(text, at)):
                ends["login"] = match.end()
                found["login"].append((start, match.end()))
        elif at >= ends["account"] and (span := identifier_span(group, text, last + 1)):
            ends["account"] = span[1]
            found["account"].append(span)
    return [(kind, *span) for kind in KINDS for span in found[kind]]


@F.pandas_udf(SPANS)
def personal_spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Spans of each text; none for a null or empty one."""
    for batch in texts:
        yield batch.map(lambda text: [{"kind": k, "start": s, "end": e} for k, s, e in spans_in(text)] if text else [])


def mask(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind, as in ``<EMAIL>``."""
    pieces, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans_in(text)):
        if start >= done:
            pieces += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, -end)
    return "".join([*pieces, text[done:]])


@F.pandas_udf(T.StringType())
def masked_text(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda text: mask(text) if text else text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document with the number of matches by kind, a digest of the base kinds and all spans."""
    found = docs.select("doc_id", personal_spans("text").alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and ``n_chars``, if there, counted anew; null texts stay null."""
    masked = docs.withColumn("text", masked_text("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
