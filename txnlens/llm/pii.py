"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes
and cues for account numbers. At each anchor a small parser reads outwards to the
ends of the address or number and checks it. Text between anchors is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

#: Kinds in the order in which spans are listed; the first four are the base kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = frozenset("0123456789")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
URL_REST = re.compile(r"://[^\s<>\"'|]*[^\s<>\"'|.,;:!?)\]]")
IBAN = re.compile(r"[:\s]{0,3}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})")
ACCOUNT = re.compile(r"(?:\x20(?:no|number|nr)\b)?[.:#\s]{0,3}([0-9](?:[\x20-]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
SCHEMES = ("http", "https", "ftp")
ACCOUNT_CUES = ("account", "Account", "ACCOUNT", "acct", "Acct", "konto", "Konto", "compte", "Compte", "cuenta", "Cuenta")
IBAN_CUES = ("IBAN", "Iban", "iban")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def valid_iban(text: str) -> bool:
    """Check digits of ISO 13616: letters count as 10 to 35, and the whole leaves 1 when divided by 97."""
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, role in [("@", "email"), ("+", "phone"), ("://", "url"), *((d, "number") for d in DIGITS), *((c, "iban") for c in IBAN_CUES), *((c, "account") for c in ACCOUNT_CUES)]:
        found.add_word(text, (role, len(text)))
    found.make_automaton()
    return found


def parser() -> Callable[[str], list[tuple[str, int, int]]]:
    """A function from a text to its spans ``(kind, start, end)``, in code points, end exclusive.

    Matches of one kind never overlap: the leftmost is taken and reading goes on
    behind it, whether or not its value passes the check.
    """
    automaton = anchors()

    def spans(text: str) -> list[tuple[str, int, int]]:
        found: list[tuple[str, int, int]] = []
        read_to = dict.fromkeys(KINDS, 0)

        def take(kind: str, start: int, end: int, valid: bool) -> None:
            read_to[kind] = end
            if valid:
                found.append((kind, start, end))

        for last, (role, length) in automaton.iter(text):
            at = last - length + 1
            if role == "number":
                if at and text[at - 1] in DIGITS:
                    continue  # only the first digit of a run can begin a match
                if at >= read_to["ip"] and (m := IP.match(text, at)):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                if at >= read_to["card"] and (m := CARD.match(text, at)):
                    digits = only_digits(m[0])
                    take("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
            elif role == "phone":
                if at >= read_to["phone"] and (m := PHONE.match(text, at)):
                    take("phone", at, m.end(), 8 <= len(only_digits(m[0])) <= 15)
            elif role == "email":
                start = at
                while start > read_to["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at and (m := DOMAIN.match(text, at + 1)):
                    take("email", start, m.end(), True)
            elif role == "url":
                scheme = next((s for s in SCHEMES if text[max(0, at - len(s)) : at].lower() == s), None)
                if scheme and at - len(scheme) >= read_to["url"] and (m := URL_REST.match(text, at)):
                    take("url", at - len(scheme), m.end(), True)
            elif last >= read_to[role] and (m := (IBAN if role == "iban" else ACCOUNT).match(text, last + 1)):
                take(role, m.start(1), m.end(1), role == "account" or valid_iban(m[1]))
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` by kind and start, for every text.

    Kinds: email, ip, card, phone, and besides them url, iban and account number.
    A null or empty text has no spans. Repeated rows each get their own result.
    """

    def start() -> Callable[[str | None], tuple]:
        spans = parser()
        return lambda text: (",".join(f"{k}:{a}:{b}" for k, a, b in spans(text or "")),)

    found = map_texts(docs, start, {"found": "string"})
    span = lambda s: F.struct(
        F.split(s, ":")[0].alias("kind"), F.split(s, ":")[1].cast("long").alias("start"), F.split(s, ":")[2].cast("long").alias("end")
    )
    return found.select("doc_id", F.transform(F.filter(F.split("found", ","), lambda s: s != ""), span).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data does each document hold, and where?"""
    spans = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(count(kind) for kind in BASE_KINDS),
        F.sha2(F.array_join(F.transform(base, listed), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", listed), ",").alias("spans"),
    )
