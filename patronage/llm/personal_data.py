"""Personal data: candidate spans, boosted trees and redaction.

Generators with high recall propose spans: anything around an @ or an "at", and
any run of seven or more digits with separators, or of four short numbers.  Spans of an exact format (an e-mail
address, an IPv4 address, a card number that passes its check digit, an
international phone number) always count.  For the others, boosted trees judge
format and context; they learn from made-up examples and from all exact and
failed spans of the table, and a threshold calibrated on held-out spans selects.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.trees import Ensemble, Plan, boost, grow

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# A match never reaches beyond such a stretch, so only these are searched.
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9]")
_DIGITS_RUN = re.compile(r"[0-9]+")
_STRETCH = re.compile(r"[\x20().0-9+-]*")
_ADDRESS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Candidates without an exact format are built around these.
_AT = re.compile(r"@|(?<![A-Za-z0-9])[Aa][Tt](?![A-Za-z0-9])")
_NEXT = re.compile(r"[ \t\])}>]{0,3}")
_HOST = re.compile(r"[A-Za-z0-9-]+")
_DOT = re.compile(r" ?[\[({<]? ?(?:\.|dot(?![A-Za-z0-9])) ?[\])}>]? ?", re.I)
_NUMBERS = re.compile(r"[0-9]+(?:[ ().\[\]/+-]{1,3}[0-9]+)*")
HOSTS = 5            # parts of a host after each of which an address may end; the whole host always counts
WORDS = {"email": ("mail", "contact", "write", "reach"), "phone": ("phone", "tel", "call", "fax", "mobile"),
         "card": ("card", "visa", "credit"), "ip": ("ip", "host", "server", "address")}
ENDINGS = frozenset("com org net edu gov info io co uk de fr es it nl eu ch at us ca example test".split())
SHARE = 250          # examples that all good, or all failed, spans of a kind in a table count for at most
TREES = Plan(60, 3, 0.3, left_out=0)
PRECISION = 0.99     # of the selected spans on held-out ones


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid(kind: str, text: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def matches(text: str) -> list[tuple[int, int, str, bool]]:
    """Start, end and kind of every exact pattern's match, and whether it is
    valid; for each kind leftmost first and without overlaps."""
    # Each part of the text is passed once, however long a run of its signs is.
    found, at, free = [], text.find("@"), 0
    while at >= 0:
        start, host = at, _EMAIL_HOST.match(text, at + 1)
        if host:
            while start > free and text[start - 1] in _ADDRESS:
                start -= 1
            if start < at:
                found.append((start, host.end(), "email", True))
                free = host.end()
        at = text.find("@", at + 1)
    digit = _DIGITS.search(text)
    while digit:
        start = digit.start()
        while start and text[start - 1] in " ().+-":
            start -= 1
        end = _STRETCH.match(text, start).end()
        if end - start > 6:
            for run in _DOTTED.finditer(text, start, end):  # takes four parts after four
                parts = [m.span() for m in _DIGITS_RUN.finditer(text, *run.span())]
                found += [(parts[i][0], parts[i + 3][1], "ip", valid("ip", text[parts[i][0]:parts[i + 3][1]])) for i in range(0, len(parts) - 3, 4)]
            for kind in KINDS[2:]:
                found += [(m.start(), m.end(), kind, valid(kind, m[0])) for m in PATTERNS[kind].finditer(text, start, end)]
        digit = _DIGITS.search(text, end)
    return found


def candidates(text: str) -> list[tuple[int, int, str, bool]]:
    """Spans without an exact format; they may overlap.

    Around each @ or "at", a name and a host of two parts or more, which may
    end after each of them.  In each run of numbers, all stretches of whole numbers with as many
    digits as a phone or card number has, or with the four parts of an address.
    """
    found = []
    for m in _AT.finditer(text):
        start, host = m.start(), _NEXT.match(text, m.end()).end()
        while start > m.start() - 3 and start and text[start - 1] in " \t[({<":
            start -= 1
        name = start
        while name and text[name - 1] in _ADDRESS:
            name -= 1
        if name == start or m[0] != "@" and (start == m.start() or host == m.end()):
            continue
        part, ends = _HOST.match(text, host), []
        while part:
            ends.append(part.end())
            dot = _DOT.match(text, part.end())
            part = dot and _HOST.match(text, dot.end())
        found += [(name, end, "email", False) for end in sorted({*ends[1:HOSTS], *ends[1:][-1:]})]
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        parts = [m.span() for m in _DIGITS_RUN.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(parts):
            digits, first = 0, start - (start > 0 and text[start - 1] in "(+")
            for j in range(i, len(parts)):
                end = parts[j][1]
                digits += end - parts[j][0]
                if digits > 19:
                    break
                if 7 <= digits <= 15:
                    found.append((first if text[first] != "(" or ")" in text[start:end] else start, end, "phone", False))
                if 12 <= digits:
                    found.append((start, end, "card", False))
                if j == i + 3 and digits <= 12 and all(b - a <= 3 for a, b in parts[i:j + 1]):
                    found.append((start, end, "ip", False))
    return found


def features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[max(0, start - 24):start].lower(), text[end:end + 3]
    digits = re.sub("[^0-9]", "", span)
    parts = [p for p in re.split("[^0-9]+", span) if p]
    words = re.findall("[A-Za-z0-9]+", span)
    found = [len(span), len(digits), len(parts), max(map(len, parts), default=0), min(map(len, parts), default=0),
            span.count("."), span.count("-"), span.count(" "), span.count("("), span.startswith("+"),
            "@" in span, luhn(digits) if digits else 0, max((int(p[:9]) for p in parts), default=0),
            any(w in before for w in WORDS[kind]), before[-1:].isalnum(), after[:1].isalnum(), KINDS.index(kind),
            words[-1].lower() in ENDINGS if words else 0, "[" in span, len(re.findall(r"\bdot\b", span, re.I)),
            bool(re.search(r"[A-Za-z0-9]\. ", span)), bool(re.search("[0-9]", before[-3:])), bool(re.search("[0-9]", after)),
            bool(re.match(r"\W*(dot\b|\.\w)", text[end:end + 8], re.I)), len(parts[0]) if parts else 0,
            len(parts[-1]) if parts else 0, len(set(re.findall("[^A-Za-z0-9]+", span)))]
    return [float(min(v, 999 if i == 12 else 64)) for i, v in enumerate(found)]  # the 13th is the largest number


def examples(n: int = 1500, seed: int = 1) -> tuple[list[list[float]], list[bool]]:
    """Features of the candidates in made-up sentences, and which of them are
    the personal data that the sentence was built around."""
    rng = random.Random(seed)
    digits = lambda k: str(rng.randrange(10 ** (k - 1), 10 ** k))
    word = lambda: "".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5)))

    def email():
        at = rng.choice([" at ", " AT ", " [at] ", "[at]", " (at) ", "(at)", " @ ", "[@]"])
        dot = rng.choice([".", " dot ", " DOT ", "[dot]", " [dot] ", "(dot)", " (dot) "] if at != " at " else [".", " dot "])
        name = word() + rng.choice(["", "." + word(), "_" + word(), digits(2)])
        return name + at + dot.join([word() for _ in range(rng.choice([1, 1, 1, 2]))] + [rng.choice(sorted(ENDINGS))])

    def phone():
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice([a + b + c, f"{a} {b}{c}", f"{a}-{b}-{c}", f"({a}) {b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}",
                           f"0{digits(2)} {digits(4)} {c}", f"0{digits(3)}/{digits(6)}", f"0{digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}"])

    def card():
        start = "4" + digits(14)
        number = next(start + str(d) for d in range(10) if luhn(start + str(d)))
        return rng.choice([".", "/", "  ", " - "]).join(number[i:i + 4] for i in range(0, 16, 4))

    def ip():
        return rng.choice(["[.]", " . ", "(.)"]).join(str(rng.randrange(1, 256)) for _ in range(4))

    def other():
        day = f"20{digits(2)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
        return rng.choice([f"{word()} at {word()}. {word().title()} {word()}", f"{word()} at {word()} {word()}", f"at {digits(2)}.{digits(2)}",
                           f"{digits(2)} @ {digits(1)}.{digits(2)}", f"{day} {digits(2)}:{digits(2)}", f"{day} {day}", f"order {digits(10)}",
                           f"id {digits(rng.randrange(7, 17))}", " ".join(digits(rng.randrange(1, 6)) for _ in range(rng.randrange(2, 12))),
                           f"{digits(1)}.{digits(1)}.{digits(2)}.{digits(4)}", f"{digits(3)},{digits(3)}.{digits(2)}", f"{digits(4)}-{digits(4)}",
                           f"total {digits(4)}.{digits(2)} {digits(4)}.{digits(2)}", f"@{word()} {word()}"])

    x, y = [], []
    for i in range(n):
        kind, make = rng.choice([("email", email), ("phone", phone), ("card", card), ("ip", ip), (None, other), (None, other), (None, other)])
        lead = " ".join([word() for _ in range(rng.randrange(3))] + ([rng.choice(WORDS[kind])] if kind and rng.random() < 0.7 else []))
        lead += rng.choice([" ", ": ", ", "]) if lead else ""
        span = make()
        text = lead + span + rng.choice(["", ".", ", ", f" {word()} {word()}", f". {word().title()} {word()}", "\n"])
        for s, e, k, _ in candidates(text):
            x.append(features(text, s, e, k))
            y.append((s, e, k) == (len(lead), len(lead) + len(span), kind))
    return x, y


def _counted(batches):
    """How often each batch's spans of an exact kind, good and failed, have the
    same features."""
    for batch in batches:
        found = Counter((kind, good, tuple(features(text, s, e, kind)))
                        for text in batch.column(0).to_pylist() if text for s, e, kind, good in matches(text))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([k[i] for k in found], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.list_(pa.float64())))),
             pa.array(found.values(), pa.int64())], names=["kind", "good", "features", "n"])


def fit_examples() -> tuple[Ensemble, float]:
    """Trees and threshold from the made-up examples alone."""
    x, y = (np.array(v, float) for v in examples())
    test = np.arange(len(y)) % 4 == 0
    trees = boost(x[~test].T, y[~test], TREES)
    return trees, threshold([(p, 1, good) for p, good in zip(trees.of(x[test].T), y[test])])


def fit(docs: DataFrame) -> tuple[Ensemble, float]:
    """Trees and threshold from made-up examples and all spans of an exact kind,
    good and failed, in ``docs(doc_id, text)``.

    Spans with equal features are counted together.  Those of a kind weigh no more
    than ``SHARE`` examples in all, so that a large table does not drown the
    examples, which alone teach the trees where a table has no spans.  A quarter of
    the features is held out; its examples and failed spans set the threshold.
    """
    schema = "kind string, good boolean, features array<double>, n long"
    made_up = docs.sparkSession.createDataFrame([("", bool(good), x, 1) for x, good in zip(*examples())], schema)
    counts = docs.select("text").mapInArrow(_counted, schema).union(made_up).groupBy("kind", "good", "features").agg(F.sum("n").alias("n")).persist()
    whole = counts.groupBy("kind", "good").agg(F.sum("n").alias("whole"))  # nine rows at most
    columns = [f"f{i}" for i in range(len(features("", 0, 0, KINDS[0])))]
    rows = counts.join(F.broadcast(whole), ["kind", "good"]).select(
        "kind", F.col("good").cast("int").alias("good"), F.when(F.pmod(F.xxhash64("features"), F.lit(4)) == 0, 0).otherwise(1).alias("fold"),
        F.when(F.col("kind") == "", F.col("n")).otherwise(F.col("n") * F.least(F.lit(1.0), SHARE / F.col("whole"))).alias("weight"),
        *[F.col("features")[i].alias(c) for i, c in enumerate(columns)])
    (trees,), _ = grow(rows, columns, "good", [TREES], weight="weight")
    judged = rows.filter("fold = 0 AND (kind = '' OR good = 0)").select((F.floor(trees.prediction(columns) * 1000) / 1000).alias("p"), "weight", "good")
    levels = judged.groupBy("p").agg(F.sum("weight"), F.sum(F.col("weight") * F.col("good"))).collect()  # a few thousand at most
    counts.unpersist()
    return trees, threshold(levels)


def threshold(levels) -> float:
    """The lowest likeliness from which on ``PRECISION`` of the spans are right, or
    that of the highest precision; ``levels`` has likeliness, spans and right ones."""
    p, n, right = np.array(sorted(levels, key=lambda level: -level[0]), float).T
    last = np.append(p[1:] != p[:-1], True)  # equal ones are selected together
    precision = (np.cumsum(right) / np.cumsum(n))[last]
    return max(float(p[last][precision >= min(PRECISION, precision.max())].min()), 0.5)


def all_spans(texts: list[str], model) -> list[list[tuple[int, int, str, bool]]]:
    """Personal data of each text: start, end, kind and whether its format is
    exact, by start and kind.  Added spans overlap neither exact ones nor each
    other; of overlapping candidates the likeliest stays."""
    found = [[m for m in matches(t) if m[3]] for t in texts]
    if model:
        added = []
        for i, t in enumerate(texts):
            exact = sorted(found[i])
            starts, reach = [f[0] for f in exact], [0, *accumulate((f[1] for f in exact), max)]
            # Of the exact spans that start before a candidate's end, none reaches into it.
            added += [(i, c) for c in candidates(t) if reach[bisect_left(starts, c[1])] <= c[0]]
        if added:
            p = model[0].of(np.array([features(texts[i], *c[:3]) for i, c in added]).T)
            chosen = sorted((i, -q, c[0] - c[1], c) for (i, c), q in zip(added, p) if q >= model[1])
            taken = {}
            for i, _, _, c in chosen:
                near = taken.setdefault(i, set())
                if near.isdisjoint(range(c[0], c[1])):
                    near.update(range(c[0], c[1]))
                    found[i].append(c)
    return [sorted(f, key=lambda f: (f[0], KINDS.index(f[2]))) for f in found]


def redact(text: str, found) -> str:
    """The text with each span replaced by its kind; overlapping ones by the first's."""
    out, at = [], 0
    for start, end, kind, _ in found:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def find(docs: DataFrame, model=None) -> DataFrame:
    """``(doc_id, found, redacted)`` of every row of ``docs(doc_id, text)``;
    found holds start, end, kind and exact of each span, in code points.  A
    null text has none and stays null."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = all_spans([t or "" for t in texts], model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(("start", "end", "kind", "exact"), f)) for f in x] for x in found], kinds),
                 pa.array([t and redact(t, f) for t, f in zip(texts, found)], pa.string())],
                names=["doc_id", "found", "redacted"])
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("exact", pa.bool_())]))
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, found array<struct<start:int,end:int,kind:string,exact:boolean>>, redacted string")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, as counts and spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    exact = F.filter("found", lambda s: s["exact"])
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return find(docs, fit(docs)).select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"),
                                        listed(F.col("found")).alias("spans"))
