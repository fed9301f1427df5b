"""Personal data in whole texts: exact patterns, and a semi-Markov field for other written forms.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their usual form. What they leave is searched by a semi-Markov
conditional random field: candidate segments of bounded length are scored as a
whole, and dynamic programming picks the best set of segments and their kinds
together. It adds forms such as `(020) 555-0134` or `name (at) host (dot) org`.
Its weights are trained here on made-up examples, with dates, amounts,
versions and serial numbers among the things to leave alone.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circula.llm.batches import strings, text_slices
from circula.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]  # start, end (exclusive), kind; in code points

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMERIC = re.compile(r"[0-9+][0-9 ().+-]{6,}")  # all number patterns lie in such runs
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Segments of the field: digit groups they may join, and the training effort.
MAX_GROUPS = 8
EXAMPLES = 1500
EPOCHS = 12
SEED = 11


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            yield start, end, "email"
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then by kind."""
    found = list(_emails(text))
    for run in NUMERIC.finditer(text):
        a, b = run.span()
        for m in IP.finditer(text, a, b):
            if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text, a, b):
            if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text, a, b):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


AT = r"(?: ?[\[({] ?at ?[\])}] ?| @ ?|@ )"
DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)"
HOST = r"[\w-]{1,63}"
SPOKEN_EMAIL = re.compile(rf"(?<![\w.+-])[\w.+-]{{1,64}}(?:{AT}{HOST}(?:{DOT}{HOST}){{1,4}}| at {HOST}(?: dot {HOST}){{1,4}})", re.ASCII)
GAP = re.compile(r"[ ()./-]{1,3}")
MORE_BEFORE, MORE_AFTER = re.compile(r"[0-9][ ()./-]{1,2}\Z"), re.compile(r"[ ()./-]{1,2}[0-9]")
GROUP = re.compile(r"[+(]{0,2}[0-9]+")


def candidates(text: str, first: int = 0, last: int | None = None) -> list[tuple[int, int, str, tuple[str, ...]]]:
    """Segments of `text[first:last]` that may be personal data, with whole-segment features.

    The features also look at the characters around the stretch. A number has at
    most `MAX_GROUPS` groups of digits, and a name or a part of a host 64 characters.
    """
    last = len(text) if last is None else last
    found = []
    for m in SPOKEN_EMAIL.finditer(text, first, last):
        top = re.split(r"[^A-Za-z0-9-]+", m[0].rstrip("])"))[-1]
        features = ("bias", f"top={min(len(top), 5)}", f"top_letters={top.isalpha()}", f"bare_at={'@' in m[0]}", f"words={' at ' in m[0]}")
        found.append((*m.span(), "email", features))
    groups = [m.span() for m in GROUP.finditer(text, first, last)]
    for i, (start, _) in enumerate(groups):
        for j in range(i, min(i + MAX_GROUPS, len(groups))):
            end = groups[j][1]
            gaps = [text[groups[k][1]:groups[k + 1][0]] for k in range(i, j)]
            if any(not GAP.fullmatch(g) for g in gaps):
                break
            segment = text[start:end]
            digits = _digits(segment)
            whole = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum()) and text[start - 1:start] not in ("-", ".", "/", ",", ":")
            sizes = [len(_digits(text[a:b])) for a, b in groups[i:j + 1]]
            shape = "-".join(map(str, sizes))
            more = bool(MORE_BEFORE.search(text, max(start - 4, 0), start) or MORE_AFTER.match(text, end))
            features = ("bias", f"whole={whole}", f"shape={shape}", f"sign={segment[0] if segment[0] in '+(' else ''}",
                        f"gaps={''.join(sorted(set(''.join(gaps))))}", f"digits={len(digits)}", f"zero={digits[:2] if digits[0] == '0' and digits[1:2] == '0' else digits[0] == '0'}",
                        f"more={more}", f"groups={len(sizes)}", f"least={min(min(sizes[1:], default=9), 4)}", f"long={len(digits) > 8 and digits[0] == '0'}")
            if 7 <= len(digits) <= 15:
                found.append((start, end, "phone", features))
            if 13 <= len(digits) <= 19:
                found.append((start, end, "card", (*features, f"luhn={luhn(digits)}")))
    return found


def _scores(spans: list, weights: dict) -> list[float]:
    return [sum(weights.get((kind, f), 0.0) for f in features) for _, _, kind, features in spans]


def _add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + math.log1p(math.exp(low - high)) if low > -math.inf else high


def best_spans(text: str, weights: dict, first: int = 0, last: int | None = None) -> list[Span]:
    """The highest-scoring set of segments of `text[first:last]` that do not overlap; all other characters score zero."""
    spans = candidates(text, first, last)
    ending: dict[int, list] = {}
    for (start, end, kind, _), score in zip(spans, _scores(spans, weights)):
        ending.setdefault(end, []).append((score, start, kind))
    points = sorted({at for start, end, *_ in spans for at in (start, end)})
    total, best, back = 0.0, {}, {}
    for at in points:
        for score, start, kind in ending.get(at, ()):
            if best[start] + score > total:
                total, back[at] = best[start] + score, (start, at, kind)
        best[at] = total
    chosen, free = [], len(text)
    for at in reversed(points):
        if at <= free and at in back:
            chosen.append(back[at])
            free = back[at][0]
    return chosen[::-1]


def _expected(text: str, spans: list, scores: list[float]) -> list[float]:
    """Probability of each segment over all ways to segment the text."""
    n = len(text)
    before, after = [0.0] * (n + 1), [0.0] * (n + 1)
    ending, starting = {}, {}
    for k, (start, end, *_) in enumerate(spans):
        ending.setdefault(end, []).append(k)
        starting.setdefault(start, []).append(k)
    for at in range(1, n + 1):
        before[at] = before[at - 1]
        for k in ending.get(at, ()):
            before[at] = _add(before[at], before[spans[k][0]] + scores[k])
    for at in range(n - 1, -1, -1):
        after[at] = after[at + 1]
        for k in starting.get(at, ()):
            after[at] = _add(after[at], after[spans[k][1]] + scores[k])
    return [math.exp(before[s[0]] + score + after[s[1]] - before[n]) for s, score in zip(spans, scores)]


def _examples(rnd: random.Random) -> Iterator[tuple[str, Span | None]]:
    """Made-up texts with at most one piece of personal data each."""
    d = lambda form: re.sub("d", lambda _: str(rnd.randrange(10)), re.sub("D", lambda _: str(rnd.randrange(1, 10)), form))
    word = lambda: "".join(rnd.choices("abcdefghiklmnoprstu", k=rnd.randint(2, 8)))

    def card(form: str) -> str:
        body = d(form[:-1])
        return next(body + c for c in "0123456789" if luhn(_digits(body + c)))

    def phone() -> str:
        """An area code and a few groups, as written in many countries."""
        mark = rnd.choice(" -.")
        head = rnd.choice(["0D", "0dd", "0ddd", "(0dd)", "(0ddd)", "00DD ddd", "00DD Dd", "+DD (0)dd"])
        if head == "0D":
            return d(mark.join([head, "dd", "dd", "dd", "dd"]))
        if rnd.random() < 0.15:
            return d(f"0ddd/{rnd.choice(['dddddd', 'ddddddd', 'ddddd'])}")
        return d(mark.join([head, *rnd.choice([["ddd", "dddd"], ["ddd", "ddd"], ["ddd", "dd", "dd"], ["dd", "dd", "dd", "dd"], ["ddddddd"], ["dddd", "ddd"]])]))

    phones = ["(Ddd) ddd-dddd", "(0dd) ddd-dddd", "Ddd-ddd-dddd", "Ddd.ddd.dddd", "0dd dddd dddd", "0ddd dddddd", "00DD ddd ddddddd", "1-Ddd-ddd-dddd",
              "+DD (0)dd ddd dddd", "+D ddd dddd"]
    cards = ["Dddd dddd dddd d", "Ddddddddddddd", "Dddd.dddd.dddd.dddd", "Dddd (dddd) dddd dddd"]
    other = ["20dd-0D-1d", "20dd-0D-1d 1d.dd.dd", "1d.0D.20dd", "0D.1d.20dd 1d.dd", "Dddddddd", "Ddddddddddd", "Ddddddddddddddd", "Dddddddddddddddd", "Dddd dddd dddd dddd",
             "Ddd ddd ddd", "1d/0D/20dd", "0D/1d/20dd", "0D/1d/dd", "1d:dd 0D/0D/20dd", "Dd Dd Dd Dd Dd", "D D D D D D D D", "Dd/Dd/Dd/Dd", "20dd/dddd", "Dddd/Dddd", "00dddddd", "0.dddddddd",
             "20dd 20dd 20dd", "0D 0D 20dd", "0D.0D.20dd - 1d.0D.20dd", "D ddd ddd.dd", "D.dd.ddd", "978-D-dd-dddddd-d", "ddddddd-dd", "D.d.d.d.d", "19dd-20dd", "Dd.ddddd, Dd.ddddd", "Ddd.ddd.ddd.ddd"]
    for k in range(EXAMPLES):
        before, after = rnd.choice(["", f"{word()} "]), rnd.choice(["", f" {word()}", ".", "!!", ", "])
        kind = ("phone", "card", "email", None, None, None)[k % 6]
        if kind == "phone":
            value = d(rnd.choice(phones)) if rnd.random() < 0.4 else phone()
        elif kind == "card":
            value = card(rnd.choice(cards))
        elif kind == "email":
            at, dot = rnd.choice([(" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", "."), ("(at)", "."), (" at ", " dot ")])
            value = f"{word()}{at}{word()}{dot}{rnd.choice(['org', 'com', 'net', 'de', 'info'])}"
        else:
            value = rnd.choice([d(rnd.choice(other)), f"{word()} @ {d('Dd.dd')}", f"{word()} at {word()}.{word()}", f"{word()} {word()} dot {word()}", f"{word()}{d('ddddddddd')}{word()}"])
            if luhn(_digits(value)) and len(_digits(value)) > 12:
                continue
        yield before + value + after, (len(before), len(before) + len(value), kind) if kind else None


@lru_cache(maxsize=1)
def trained_weights() -> dict[tuple[str, str], float]:
    """Feature weights by likelihood ascent (Adagrad with weight decay); the same in every process."""
    rnd = random.Random(SEED)
    data = [(text, candidates(text), gold) for text, gold in _examples(rnd)]
    weights: dict[tuple[str, str], float] = {}
    power: dict[tuple[str, str], float] = {}
    for _ in range(EPOCHS):
        rnd.shuffle(data)
        for text, spans, gold in data:
            chances = _expected(text, spans, _scores(spans, weights)) if spans else []
            for (start, end, kind, features), chance in zip(spans, chances):
                slope = (gold == (start, end, kind)) - chance
                for f in features:
                    key = (kind, f)
                    step = slope - 1e-3 * weights.get(key, 0.0)
                    power[key] = power.get(key, 1e-3) + step * step
                    weights[key] = weights.get(key, 0.0) + 0.5 * step / math.sqrt(power[key])
    return weights


PLACES = re.compile(r"[0-9+(][0-9 ()./+-]{5,}[0-9]|[\[({] ?at ?[\])}]| dot |@")
AROUND = 140  # characters kept on either side of a spoken "at": a name and its host fit


def _free_stretches(text: str, base: list[Span]) -> Iterator[tuple[int, int]]:
    """What the pattern spans leave free of each place that may hold other forms, from left to right."""
    windows, k = [], 0
    for place in PLACES.finditer(text):
        start, end = place.span()
        while k < len(base) and base[k][1] <= start:
            k += 1
        if k < len(base) and base[k][0] <= start and end <= base[k][1]:
            continue  # wholly found by a pattern
        if not place[0][-1].isdigit():
            start, end = max(start - AROUND, 0), min(end + AROUND, len(text))
        elif sum(c.isdigit() for c in place[0]) < 7:
            continue
        while windows and start <= windows[-1][1]:  # one search, so that no form is cut where windows meet
            before = windows.pop()
            start, end = min(start, before[0]), max(end, before[1])
        windows.append((start, end))
    at, k = 0, 0
    for start, end in windows:
        at = max(at, start)
        while k < len(base) and base[k][0] < end:
            if at < base[k][0]:
                yield at, base[k][0]
            at = max(at, base[k][1])
            k += 1
        if at < end:
            yield at, end


def find_spans(text: str, weights: dict) -> tuple[list[Span], list[Span]]:
    """Spans of the exact patterns, and those with the field's additions, which never overlap them."""
    base = pattern_spans(text)
    added = [span for stretch in _free_stretches(text, base) for span in best_spans(text, weights, *stretch)]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each row of `docs(doc_id, text)`.

    Returns `doc_id`, the number of pattern spans of each kind, `base_sha256`
    (a digest of the pattern spans as listed text) and `spans` (all spans as
    `kind:start:end`, in code points). NULL texts count as empty; repeated rows
    each give a row; other columns are ignored.
    """
    weights = trained_weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [find_spans(t, weights) for t in strings(part["text"])]
            counts = [pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], *counts, digests, pa.array([_listed(s) for _, s in found], pa.string())],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, as in `<email>`; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with all personal data in `text` masked; NULL stays NULL."""
    weights = trained_weights()

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: masked(t, find_spans(t, weights)[1]) if isinstance(t, str) else None)

    return docs.withColumn("text", mask("text"))


def list_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(spark.read.parquet(table_path(location, "documents")))
